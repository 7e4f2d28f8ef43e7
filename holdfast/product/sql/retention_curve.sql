-- uses: customer_feature_store
SELECT plan, greatest(tenure_days // 30, 1) AS tenure_month, count(*) AS customers, avg(target_churn) AS churn_rate,
       1 - avg(target_churn) AS retention_rate
FROM customer_feature_store WHERE signup_date IS NOT NULL GROUP BY ALL
