-- uses: clean_customers, telecom_feature_lookup
SELECT id, model_source, batch_id, customer_id, churn_probability, coalesce(actual_churn, outcome) AS actual_churn,
       CASE WHEN actual_churn IS NOT NULL THEN 'logged' WHEN outcome IS NOT NULL THEN 'backfilled' ELSE 'unknown' END
           AS label_origin
FROM prediction_logs
LEFT JOIN (
    SELECT 'demo' AS model_source, customer_id, (status = 'churned')::INT AS outcome FROM clean_customers
    UNION ALL SELECT 'telecom', customer_id, churn FROM telecom_feature_lookup
) USING (model_source, customer_id)
