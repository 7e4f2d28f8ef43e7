-- uses: customer_feature_store
SELECT cohort_month, count(*) AS customers, avg(target_churn) AS churn_rate, avg(engagement_score) AS avg_engagement,
       avg(feature_adoption_ratio) AS avg_adoption
FROM customer_feature_store GROUP BY ALL
