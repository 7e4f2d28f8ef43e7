WITH binned AS (
    SELECT model_source, batch_id, id, least(floor(30 * churn_probability), 29)::INT + 1 AS bin
    FROM prediction_logs WHERE churn_probability BETWEEN 0 AND 1
)
SELECT model_source, batch_id, bin, (bin - 1) / 30 AS bin_start, bin / 30 AS bin_end, count(id) AS predictions
FROM (SELECT *, unnest(range(1, 31))::INT AS bin FROM (SELECT DISTINCT model_source, batch_id FROM binned))
LEFT JOIN binned USING (model_source, batch_id, bin)
GROUP BY ALL
