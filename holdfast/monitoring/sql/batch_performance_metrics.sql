-- uses: prediction_quality
SELECT model_source, batch_id, coalesce(samples, 0) AS samples_with_ground_truth,
       roc_auc IS NOT NULL AS metrics_available, roc_auc, average_precision, precision, recall, f1, brier_score
FROM (SELECT DISTINCT model_source, batch_id FROM prediction_logs)
LEFT JOIN (FROM prediction_quality WHERE scope = 'batch') USING (model_source, batch_id)
