-- uses: checked_requests, request_answers
SELECT request_id, received_at, 'api_request' AS batch_id, model_source, customer_id, churn_probability,
       predicted_churn, risk_segment, recommended_action, experiment_group, status
FROM request_answers JOIN (SELECT request_id, received_at FROM checked_requests WHERE persist) USING (request_id)
WHERE outcome IN ('lookup', 'inline')
