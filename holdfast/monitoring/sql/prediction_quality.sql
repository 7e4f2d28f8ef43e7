-- uses: latest_prediction_report
-- The metrics of every logged batch, of each source's latest predictions and of the validation predictions.
WITH ranked AS (
    SELECT *, avg(label) OVER (sample ORDER BY score DESC) AS precision_here,
           rank() OVER (sample ORDER BY score)
               + (count(*) OVER (PARTITION BY scope, model_source, batch_id, score) - 1) / 2 AS mid_rank,
           row_number() OVER (sample ORDER BY score DESC, id) <= greatest(count(*) OVER sample // 10, 1) AS on_top
    FROM (
        SELECT 'batch', model_source, batch_id, id, churn_probability, actual_churn FROM prediction_logs
        UNION ALL
        SELECT 'latest', model_source, batch_id, prediction_id, churn_probability, actual_churn
        FROM latest_prediction_report
        UNION ALL SELECT 'validation', 'telecom', '', row_id, logistic_regression, churn FROM validation_scores
    ) AS predictions(scope, model_source, batch_id, id, score, label)
    WHERE label IN (0, 1) AND score BETWEEN 0 AND 1
    WINDOW sample AS (PARTITION BY scope, model_source, batch_id)
)
SELECT *
FROM (SELECT scope, model_source, batch_id, count(*) AS samples, avg(label) AS churn_rate FROM ranked GROUP BY ALL)
LEFT JOIN (
    SELECT scope, model_source, batch_id,
           (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / sum(1 - label) AS roc_auc,
           avg(precision_here) FILTER (label = 1) AS average_precision,
           coalesce(avg(label) FILTER (score >= 0.5), 0) AS precision,
           avg((score >= 0.5)::INT) FILTER (label = 1) AS recall,
           if(recall = 0, 0, 2 * precision * recall / (precision + recall)) AS f1,
           avg((score - label) ^ 2) AS brier_score,
           count(*) FILTER (on_top) AS top_rows, count(*) FILTER (on_top AND label = 1) AS captured,
           captured / top_rows AS top_decile_positive_rate,
           top_decile_positive_rate / greatest(avg(label), 1e-6) AS top_decile_lift,
           captured / sum(label) AS top_decile_recall
    FROM ranked GROUP BY scope, model_source, batch_id HAVING count(DISTINCT label) = 2
) USING (scope, model_source, batch_id)
