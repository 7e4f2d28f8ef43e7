-- Every raw payment as it is read, with the first row of its key.
SELECT *, min(row_id) OVER (PARTITION BY customer_id, transaction_time, amount, status) AS first_row_id
FROM (
    SELECT row_id, days_late,
           nullif(COLUMNS(['customer_id', 'status']), ''),
           try_cast(regexp_extract(transaction_time,
               '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$') AS TIMESTAMP) AS transaction_time,
           if(isnan(amount), NULL, amount) AS amount
    FROM transaction_events
)
