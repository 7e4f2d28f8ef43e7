SELECT *,
       row_number() OVER (PARTITION BY model_source, model_version
           ORDER BY average_precision DESC NULLS LAST, roc_auc DESC NULLS LAST, id)::INT AS rank_in_run,
       rank_in_run = 1 AS is_champion,
       is_champion AND model_version = max(model_version) OVER (PARTITION BY model_source) AS selected
FROM (
    SELECT id, model_source, model_version, model_name,
           nullif(try_cast((metrics -> 'average_precision')::VARCHAR AS DOUBLE), 'nan') AS average_precision,
           nullif(try_cast((metrics -> 'roc_auc')::VARCHAR AS DOUBLE), 'nan') AS roc_auc
    FROM (SELECT *, try_cast(metrics_json AS JSON) AS metrics FROM model_runs)
)
