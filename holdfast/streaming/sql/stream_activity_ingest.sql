-- uses: activity_deliveries
SELECT row_id, customer_id, event_time, session_id, lower(coalesce(feature_name, 'core_dashboard')) AS feature_name,
       duration_minutes, least(greatest(coalesce(events_in_session, 1), 1), 50) AS events_in_session
FROM activity_deliveries
WHERE row_id = first_row_id AND customer_id IS NOT NULL AND event_time IS NOT NULL AND session_id IS NOT NULL
