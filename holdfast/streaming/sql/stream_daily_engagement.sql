-- uses: stream_activity_ingest
SELECT customer_id, event_time::DATE AS event_date, count(*) AS activity_rows, count(DISTINCT session_id) AS sessions,
       count(DISTINCT feature_name) AS features_used, sum(events_in_session)::BIGINT AS total_events,
       max(event_time) AS last_event_time
FROM stream_activity_ingest GROUP BY ALL
