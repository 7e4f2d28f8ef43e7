-- uses: clean_activity_events
SELECT customer_id,
       greatest(min(age) // 86400000000, 0) AS recency_days,
       count(DISTINCT session_id) FILTER (days <= 30) AS sessions_last_30d,
       count(DISTINCT event_time::DATE) FILTER (days <= 30) AS active_days_last_30d,
       count(DISTINCT session_id) FILTER (days <= 84) / 12 AS frequency_per_week,
       sum(duration_minutes) FILTER (days <= 30) AS duration_minutes_last_30d,
       count(DISTINCT feature_name) FILTER (days <= 90) AS feature_usage_count_90d,
       avg(events_in_session) FILTER (days <= 90) AS avg_events_per_session,
       [count(DISTINCT session_id) FILTER (week = 7), count(DISTINCT session_id) FILTER (week = 6),
        count(DISTINCT session_id) FILTER (week = 5), count(DISTINCT session_id) FILTER (week = 4),
        count(DISTINCT session_id) FILTER (week = 3), count(DISTINCT session_id) FILTER (week = 2),
        count(DISTINCT session_id) FILTER (week = 1), count(DISTINCT session_id) FILTER (week = 0)] AS weekly_sessions
FROM (
    SELECT *, epoch_us(TIMESTAMP '2026-01-15') - epoch_us(event_time) AS age,
           age / 86400e6 AS days, floor(days / 7) AS week
    FROM clean_activity_events
)
GROUP BY customer_id
