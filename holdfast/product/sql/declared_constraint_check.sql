-- uses: clean_customers, clean_activity_events, clean_transactions, clean_support_tickets
WITH cells AS (
    SELECT 'customers' AS table_name, * FROM (SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM clean_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
    UNION ALL
    SELECT 'activity_events', * FROM (SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM clean_activity_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
    UNION ALL
    SELECT 'transaction_events', * FROM (SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM clean_transactions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
    UNION ALL
    SELECT 'support_tickets', * FROM (SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM clean_support_tickets)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
)
SELECT table_name, row_id, column_name, 'not_null' AS violation FROM cells
WHERE cell IS NULL AND column_name IN ('signup_date', 'monthly_revenue', 'duration_minutes', 'amount')
UNION ALL
SELECT table_name, row_id, column_name, 'max_length' FROM cells
WHERE length(cell) > CASE
    WHEN column_name IN ('customer_id', 'session_id', 'feature_name', 'ticket_id') THEN 64
    WHEN column_name = 'priority' OR (column_name = 'status' AND table_name = 'customers') THEN 16
    WHEN column_name IN ('plan', 'country', 'acquisition_channel', 'category', 'status') THEN 32
END
UNION ALL
SELECT table_name, row_id, column_name, 'foreign_key' FROM cells
WHERE column_name = 'customer_id' AND cell NOT IN (SELECT customer_id FROM clean_customers)
