-- Every raw customer row as it is read, with the first row of its key.
SELECT *, min(row_id) OVER (PARTITION BY customer_id) AS first_row_id
FROM (
    SELECT row_id,
           nullif(COLUMNS(['customer_id', 'plan', 'country', 'status', 'acquisition_channel']), ''),
           try_cast(regexp_extract(COLUMNS(['signup_date', 'churned_at']),
               '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$') AS TIMESTAMP),
           if(isnan(monthly_revenue), NULL, monthly_revenue) AS monthly_revenue
    FROM customers
)
