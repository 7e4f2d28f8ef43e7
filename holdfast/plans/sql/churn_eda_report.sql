-- uses: customer_feature_store, churn_driver_gaps
SELECT if(item = 'churn_rate', 'overall', 'pattern') AS section, item, value
FROM (
    SELECT avg(target_churn) AS churn_rate,
           avg(target_churn) FILTER (customer_segment = 'dormant_user') AS dormant_user_churn_rate,
           avg(target_churn) FILTER (customer_segment = 'power_user') AS power_user_churn_rate,
           avg(engagement_score) FILTER (target_churn = 0) AS avg_engagement_active,
           avg(engagement_score) FILTER (target_churn = 1) AS avg_engagement_churned
    FROM customer_feature_store
) UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(*)))
UNION ALL SELECT 'plan_churn', plan, avg(target_churn) FROM customer_feature_store GROUP BY plan
UNION ALL SELECT 'segment_count', customer_segment, count(*) FROM customer_feature_store GROUP BY customer_segment
UNION ALL SELECT 'top_driver', feature, gap FROM churn_driver_gaps WHERE driver_rank <= 8
UNION ALL SELECT 'warning', feature, gap FROM churn_driver_gaps
WHERE (feature IN ('recency_days', 'failed_transactions_180d', 'avg_resolution_hours') AND round(gap, 4) > 0)
   OR (feature = 'feature_adoption_ratio' AND round(gap, 4) < 0)
