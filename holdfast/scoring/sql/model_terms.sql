-- uses: customer_numbers, customer_categories, subscriber_values, checked_requests, align_request_features
-- Everything that gets scored (customers, holdout rows and requests), with one row per feature of its model.
WITH stored AS (
    SELECT 'demo' AS model_source, customer_id, feature, number, NULL AS category FROM customer_numbers
    UNION ALL SELECT 'demo', customer_id, feature, NULL, category FROM customer_categories
    UNION ALL SELECT 'telecom', customer_id, feature, number, category
    FROM subscriber_values SEMI JOIN telecom_feature_lookup USING (dataset_split, row_id)
), given AS (
    SELECT {'scope': 'customer', 'id': 0::BIGINT, 'customer_id': customer_id} AS subject, * EXCLUDE customer_id
    FROM stored WHERE model_source = 'demo'
    UNION ALL
    SELECT {'scope': 'holdout', 'id': row_id, 'customer_id': customer_id}, 'telecom', feature, number, category
    FROM subscriber_values WHERE dataset_split = 'holdout'
    UNION ALL
    SELECT {'scope': 'request', 'id': request_id, 'customer_id': customer_id}, model_source, feature, number, category
    FROM checked_requests JOIN stored USING (model_source, customer_id) WHERE outcome = 'lookup'
    UNION ALL
    SELECT {'scope': 'request', 'id': request_id, 'customer_id': customer_id}, model_source, feature,
           number_value, text_value
    FROM checked_requests JOIN align_request_features USING (request_id)
)
SELECT subject, model_source, feature, kind, mean, std, importance,
       if(kind = 'numeric', coalesce(number, default_number, 0), NULL) AS value,
       if(kind = 'categorical', coalesce(category, default_text), NULL) AS text,
       CASE kind
           WHEN 'numeric' THEN coefficient * ((value - mean) / if(std = 0, 1, std))
           WHEN 'categorical'
               THEN coalesce(list_sum([entry.coefficient FOR entry IN levels IF entry.category = text]), 0)
           WHEN 'intercept' THEN coefficient
           ELSE 0
       END AS contribution
FROM (SELECT DISTINCT subject, model_source FROM given)
JOIN model_features USING (model_source)
LEFT JOIN given USING (subject, model_source, feature)
