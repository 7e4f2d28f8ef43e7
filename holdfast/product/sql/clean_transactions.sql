-- uses: transaction_deliveries, outlier_fences
SELECT row_id, customer_id, transaction_time,
       least(greatest(coalesce(amount, fill_value), lower_fence), upper_fence) AS amount,
       lower(coalesce(status, 'succeeded')) AS status,
       least(greatest(coalesce(days_late, 0), 0), 90) AS days_late
FROM transaction_deliveries JOIN outlier_fences ON table_name = 'transaction_events'
WHERE row_id = first_row_id AND customer_id IS NOT NULL AND transaction_time IS NOT NULL
