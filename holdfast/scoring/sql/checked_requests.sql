-- uses: model_source_registry, clean_customers, telecom_feature_lookup
WITH requests AS (
    SELECT DISTINCT request_id, received_at, nullif(customer_id, '') AS given_id, coalesce(persist, false) AS persist,
           if(coalesce(model_source, '') IN ('', 'auto'),
              (SELECT model_source FROM model_source_registry WHERE is_active), model_source) AS source,
           if(json_type(try_cast(features AS JSON)) = 'OBJECT', features, '{}') AS payload
    FROM scoring_requests
), checked AS (
    SELECT *, CASE
        WHEN given_id IS NULL AND len(json_keys(payload)) = 0 THEN 'invalid'
        WHEN source IS NULL OR source NOT IN (SELECT model_source FROM model_source_registry WHERE available)
            THEN 'unknown_source'
        WHEN source = 'demo' AND given_id IN (SELECT customer_id FROM clean_customers) THEN 'lookup'
        WHEN source = 'telecom' AND given_id IN (SELECT customer_id FROM telecom_feature_lookup) THEN 'lookup'
        WHEN given_id IS NOT NULL THEN 'not_found'
        ELSE 'inline' END AS outcome
    FROM requests
)
SELECT request_id, source AS model_source,
       if(outcome = 'invalid', NULL, coalesce(given_id, payload ->> 'customer_id', 'adhoc-customer')) AS customer_id,
       outcome, persist, received_at, payload
FROM checked
