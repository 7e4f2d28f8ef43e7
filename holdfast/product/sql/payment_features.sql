-- uses: clean_customers, clean_transactions
SELECT customer.customer_id,
       coalesce(avg(days_late), 0) AS avg_payment_delay_days,
       count(*) FILTER (payment.status <> 'succeeded') AS failed_transactions_180d,
       coalesce(sum(amount) FILTER (payment.status = 'succeeded'
           AND transaction_time >= TIMESTAMP '2026-01-15' - INTERVAL 90 DAY), 0) AS monetary_value_90d,
       coalesce(avg(amount), (SELECT median(monthly_revenue) FROM clean_customers)) AS avg_invoice_amount
FROM clean_customers AS customer
LEFT JOIN clean_transactions AS payment
    ON payment.customer_id = customer.customer_id AND transaction_time >= TIMESTAMP '2026-01-15' - INTERVAL 180 DAY
GROUP BY customer.customer_id
