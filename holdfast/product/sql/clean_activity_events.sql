-- uses: stream_activity_ingest, outlier_fences
SELECT events.* REPLACE (
    least(greatest(coalesce(duration_minutes, fill_value), lower_fence), upper_fence) AS duration_minutes
)
FROM stream_activity_ingest AS events JOIN outlier_fences ON table_name = 'activity_events'
