-- uses: customer_feature_store
SELECT cohort_month, plan, count(*) AS customers, sum(target_churn)::BIGINT AS churned, avg(target_churn) AS churn_rate
FROM customer_feature_store GROUP BY ALL
