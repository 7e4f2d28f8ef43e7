-- uses: prediction_quality
SELECT model_source, batch_id, samples, top_rows, captured, top_decile_positive_rate, top_decile_lift, top_decile_recall
FROM prediction_quality WHERE scope = 'batch' AND roc_auc IS NOT NULL
