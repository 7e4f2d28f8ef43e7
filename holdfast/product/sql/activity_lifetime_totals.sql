-- uses: clean_activity_events
SELECT customer_id, max(event_time) AS last_activity_at, count(DISTINCT session_id) AS total_sessions,
       coalesce(sum(duration_minutes), 0) AS total_minutes,
       greatest((epoch_us(TIMESTAMP '2026-01-15') - epoch_us(max(event_time))) // 86400000000, 0) AS recency_days
FROM clean_activity_events
GROUP BY customer_id
