-- uses: customer_feature_store, feature_drift, prediction_quality
SELECT headline.*, coalesce(samples, 0) AS samples_with_ground_truth, roc_auc IS NOT NULL AS metrics_available,
       roc_auc, average_precision, precision, recall, f1, brier_score,
       top_decile_positive_rate, top_decile_lift, top_decile_recall
FROM (
    SELECT 'demo' AS model_source, count(*) AS population_size, avg(target_churn) AS churn_rate,
           (SELECT count(*) FROM feature_drift WHERE drift_flag) AS drift_flag_count,
           (SELECT list(feature ORDER BY drift_rank)[:10] FROM feature_drift) AS top_drifted_features,
           (SELECT max(batch_id) FROM latest_prediction_report WHERE model_source = 'demo') AS scored_batch_id
    FROM customer_feature_store
) AS headline
LEFT JOIN (FROM prediction_quality WHERE scope = 'latest') USING (model_source)
