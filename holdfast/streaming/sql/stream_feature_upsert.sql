-- uses: usage_by_customer_id
SELECT customer_id, recency_days, sessions_last_30d, active_days_last_30d, frequency_per_week, feature_usage_count_90d,
       feature_usage_count_90d / 6 AS feature_adoption_ratio,
       list_sum([(place - 4.5e0) * sessions FOR sessions, place IN weekly_sessions]) / 42 AS activity_trend_slope
FROM usage_by_customer_id
