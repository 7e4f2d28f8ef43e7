-- uses: clean_customers, usage_by_customer_id
SELECT customer_id, coalesce(recency_days, 999) AS recency_days,
       coalesce(sessions_last_30d, 0) AS sessions_last_30d,
       coalesce(active_days_last_30d, 0) AS active_days_last_30d,
       coalesce(frequency_per_week, 0) AS frequency_per_week,
       coalesce(duration_minutes_last_30d, 0) AS duration_minutes_last_30d,
       coalesce(feature_usage_count_90d, 0) AS feature_usage_count_90d,
       coalesce(feature_usage_count_90d, 0) / 6 AS feature_adoption_ratio,
       greatest(6 - coalesce(feature_usage_count_90d, 0), 0) AS drop_off_points,
       coalesce(avg_events_per_session, 0) AS avg_events_per_session
FROM clean_customers LEFT JOIN usage_by_customer_id USING (customer_id)
