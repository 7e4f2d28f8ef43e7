-- uses: model_run_ledger
SELECT *, available AND row_number() OVER (ORDER BY available DESC, last_trained_at DESC, model_source) = 1 AS is_active
FROM (SELECT model_source, model_name, model_version FROM model_run_ledger WHERE selected)
JOIN (
    SELECT model_source, count(DISTINCT model_version) AS runs, max(run_timestamp) AS last_trained_at,
           model_source IN (SELECT model_source FROM model_features WHERE model_source IN ('demo', 'telecom'))
               AS available
    FROM model_runs GROUP BY model_source
) USING (model_source)
