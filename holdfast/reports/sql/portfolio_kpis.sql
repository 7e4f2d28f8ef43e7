-- uses: clean_customers, latest_prediction_report
SELECT model_source, customers, observed_churn_rate, count(customer_id) AS scored_customers,
       count(*) FILTER (risk_segment = 'high_risk') AS high_risk_customers,
       coalesce(avg(churn_probability) FILTER (NOT isnan(churn_probability)), 0) AS avg_predicted_risk
FROM (
    SELECT 'demo' AS model_source, count(*) AS customers, avg((status = 'churned')::INT) AS observed_churn_rate
    FROM clean_customers
    UNION ALL
    SELECT 'telecom', (SELECT count(*) FROM telecom_holdout), avg((churn = 'Yes')::INT)
    FROM telecom_train WHERE churn IN ('Yes', 'No')
)
LEFT JOIN latest_prediction_report USING (model_source)
GROUP BY ALL
