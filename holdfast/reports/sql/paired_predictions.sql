-- Every logged prediction with the last action record that belongs to it.
SELECT *
FROM prediction_logs
LEFT JOIN (
    SELECT * EXCLUDE id FROM retention_actions
    QUALIFY id = max(id) OVER (PARTITION BY customer_id, batch_id, churn_probability, risk_segment)
) USING (customer_id, batch_id, churn_probability, risk_segment)
