-- uses: telecom_prepare_datasets
-- The 91 model features, one row per subscriber row and feature. Only categories have a text.
SELECT dataset_split, row_id, customer_id, feature,
       if(cell.is_text, NULL, try_cast(cell.text AS DOUBLE)) AS number, if(cell.is_text, cell.text, NULL) AS category
FROM (
    SELECT dataset_split, row_id, customer_id, {
        'is_text': typeof(COLUMNS(* EXCLUDE (dataset_split, row_id, customer_id))) = 'VARCHAR',
        'text': COLUMNS(* EXCLUDE (dataset_split, row_id, customer_id))::VARCHAR
    }
    FROM telecom_prepare_datasets
) UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (dataset_split, row_id, customer_id))))
WHERE feature NOT IN ('churn', 'service_area', 'occupation', 'credit_rating', 'prizm_code')
