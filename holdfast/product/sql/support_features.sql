-- uses: clean_customers, clean_support_tickets
SELECT customer.customer_id, count(ticket_id) AS tickets_90d,
       coalesce(avg(epoch_us(resolved_at) - epoch_us(opened_at)) / 3600e6, 0) AS avg_resolution_hours,
       coalesce(avg(satisfaction_score), 4) AS avg_ticket_csat,
       count(ticket_id) - count(resolved_at) AS open_tickets_90d
FROM clean_customers AS customer
LEFT JOIN clean_support_tickets AS ticket
    ON ticket.customer_id = customer.customer_id AND opened_at >= TIMESTAMP '2026-01-15' - INTERVAL 90 DAY
GROUP BY customer.customer_id
