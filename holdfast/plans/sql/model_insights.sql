-- uses: model_source_registry, model_run_ledger
SELECT registry.model_source, registry.model_name, registry.model_version, is_active, roc_auc, average_precision,
       nullif(try_cast((metrics -> 'precision')::VARCHAR AS DOUBLE), 'nan') AS precision,
       nullif(try_cast((metrics -> 'recall')::VARCHAR AS DOUBLE), 'nan') AS recall,
       nullif(try_cast((metrics -> 'f1')::VARCHAR AS DOUBLE), 'nan') AS f1,
       0.5::DOUBLE AS decision_threshold, leaderboard, features[:12] AS top_features, importances[:12] AS top_importances
FROM model_source_registry AS registry
JOIN model_run_ledger USING (model_source, model_version)
JOIN (SELECT id, try_cast(metrics_json AS JSON) AS metrics FROM model_runs) USING (id)
JOIN (
    SELECT model_source, model_version, list(model_name ORDER BY rank_in_run) AS leaderboard
    FROM model_run_ledger GROUP BY ALL
) USING (model_source, model_version)
JOIN (
    SELECT model_source, list(feature ORDER BY isnan(importance), importance DESC, feature) AS features,
           list(importance ORDER BY isnan(importance), importance DESC) AS importances
    FROM model_features WHERE kind IN ('numeric', 'categorical') GROUP BY ALL
) USING (model_source)
WHERE available AND selected
