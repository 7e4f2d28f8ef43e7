-- uses: customer_deliveries, activity_deliveries, transaction_deliveries, ticket_deliveries
SELECT table_name, row_id, if(row_id > first, 'repeat', 'missing_' || lacks) AS reason,
       if(row_id > first, first, NULL) AS first_row_id
FROM (
    SELECT 'customers', row_id, first_row_id, CASE WHEN customer_id IS NULL THEN 'customer_id' END
    FROM customer_deliveries
    UNION ALL
    SELECT 'activity_events', row_id, first_row_id,
           CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN event_time IS NULL THEN 'event_time'
                WHEN session_id IS NULL THEN 'session_id' END
    FROM activity_deliveries
    UNION ALL
    SELECT 'transaction_events', row_id, first_row_id,
           CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN transaction_time IS NULL THEN 'transaction_time' END
    FROM transaction_deliveries
    UNION ALL
    SELECT 'support_tickets', row_id, first_row_id,
           CASE WHEN ticket_id IS NULL THEN 'ticket_id' WHEN customer_id IS NULL THEN 'customer_id'
                WHEN opened_at IS NULL THEN 'opened_at' END
    FROM ticket_deliveries
) AS deliveries(table_name, row_id, first, lacks)
WHERE reason IS NOT NULL
