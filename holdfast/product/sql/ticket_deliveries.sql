-- Every raw ticket as it is read, with the first row of its key.
SELECT *, min(row_id) OVER (PARTITION BY ticket_id) AS first_row_id
FROM (
    SELECT row_id,
           nullif(COLUMNS(['ticket_id', 'customer_id', 'priority', 'category']), ''),
           try_cast(regexp_extract(COLUMNS(['opened_at', 'resolved_at']),
               '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$') AS TIMESTAMP),
           if(isnan(satisfaction_score), NULL, satisfaction_score) AS satisfaction_score
    FROM support_tickets
)
