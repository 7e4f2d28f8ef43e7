SELECT batch_id, count(*) FILTER (what = 'prediction') AS predictions, count(*) FILTER (what = 'action') AS actions,
       count(*) FILTER (what = 'pair') AS pairs,
       count(*) FILTER (what = 'lone prediction') AS predictions_without_action,
       count(*) FILTER (what = 'lone action') AS actions_without_prediction,
       count(*) FILTER (what = 'repeat') AS repeated_customers
FROM (
    SELECT batch_id, 'prediction' AS what FROM prediction_logs
    UNION ALL SELECT batch_id, 'action' FROM retention_actions
    UNION ALL SELECT batch_id, 'pair'
    FROM prediction_logs JOIN retention_actions USING (customer_id, batch_id, churn_probability, risk_segment)
    UNION ALL SELECT batch_id, 'lone prediction'
    FROM prediction_logs ANTI JOIN retention_actions USING (customer_id, batch_id, churn_probability, risk_segment)
    UNION ALL SELECT batch_id, 'lone action'
    FROM retention_actions ANTI JOIN prediction_logs USING (customer_id, batch_id, churn_probability, risk_segment)
    UNION ALL SELECT batch_id, 'repeat' FROM prediction_logs GROUP BY batch_id, customer_id HAVING count(*) > 1
)
GROUP BY batch_id
