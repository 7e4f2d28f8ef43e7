-- uses: customer_deliveries, activity_deliveries, transaction_deliveries
SELECT *, coalesce(value, median(value) OVER (PARTITION BY table_name)) AS filled
FROM (
    SELECT 'customers' AS table_name, 'monthly_revenue' AS column_name, monthly_revenue AS value
    FROM customer_deliveries WHERE row_id = first_row_id
    UNION ALL
    SELECT 'activity_events', 'duration_minutes', duration_minutes FROM activity_deliveries WHERE row_id = first_row_id
    UNION ALL
    SELECT 'transaction_events', 'amount', amount FROM transaction_deliveries WHERE row_id = first_row_id
)
