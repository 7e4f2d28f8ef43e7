-- uses: ticket_deliveries
SELECT ticket_id, row_id, customer_id, opened_at, resolved_at,
       lower(coalesce(priority, 'medium')) AS priority, lower(coalesce(category, 'general')) AS category,
       least(greatest(coalesce(satisfaction_score, median(satisfaction_score) OVER (), 3), 1), 5) AS satisfaction_score
FROM ticket_deliveries
WHERE row_id = first_row_id
QUALIFY ticket_id IS NOT NULL AND customer_id IS NOT NULL AND opened_at IS NOT NULL
