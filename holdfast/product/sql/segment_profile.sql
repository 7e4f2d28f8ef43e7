-- uses: customer_feature_store
SELECT customer_segment, count(*) AS customers, avg(target_churn) AS churn_rate,
       avg(engagement_score) AS avg_engagement, avg(feature_adoption_ratio) AS avg_adoption,
       avg(sessions_last_30d) AS avg_sessions_last_30d
FROM customer_feature_store GROUP BY ALL
