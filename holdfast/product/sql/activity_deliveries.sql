-- Every raw event as it is read, with the first row of its key.
SELECT *, min(row_id) OVER (PARTITION BY customer_id, session_id, feature_name, event_time) AS first_row_id
FROM (
    SELECT row_id, events_in_session,
           nullif(COLUMNS(['customer_id', 'session_id', 'feature_name']), ''),
           try_cast(regexp_extract(event_time,
               '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$') AS TIMESTAMP) AS event_time,
           if(isnan(duration_minutes), NULL, duration_minutes) AS duration_minutes
    FROM activity_events
)
