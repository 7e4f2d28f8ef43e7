-- uses: telecom_prepare_datasets
SELECT customer_id, dataset_split, row_id, count(*) OVER (PARTITION BY customer_id) AS source_rows, churn,
       monthly_revenue, monthly_minutes, months_in_service, service_area_grouped, service_tenure_band
FROM telecom_prepare_datasets
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY dataset_split = 'train', row_id) = 1
