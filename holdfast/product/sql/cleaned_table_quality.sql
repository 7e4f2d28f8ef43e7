-- uses: clean_customers, clean_activity_events, clean_transactions, clean_support_tickets
SELECT table_name, count(*) AS row_count, avg(1 - list_count(cells) / len(cells)) AS missing_rate,
       1 - count(DISTINCT cells) / count(*) AS duplicate_rate
FROM (
    SELECT 'customers' AS table_name, [UNPACK(COLUMNS(* EXCLUDE row_id)::VARCHAR), 'created_at'] AS cells
    FROM clean_customers
    UNION ALL SELECT 'activity_events', [UNPACK(COLUMNS(* EXCLUDE row_id)::VARCHAR)] FROM clean_activity_events
    UNION ALL SELECT 'transaction_events', [UNPACK(COLUMNS(* EXCLUDE row_id)::VARCHAR)] FROM clean_transactions
    UNION ALL SELECT 'support_tickets', [UNPACK(COLUMNS(* EXCLUDE row_id)::VARCHAR)] FROM clean_support_tickets
)
GROUP BY table_name
