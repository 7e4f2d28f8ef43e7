-- uses: paired_predictions
SELECT model_source, customer_id, batch_id, id AS prediction_id, churn_probability, risk_segment, actual_churn,
       coalesce(recommended_action, action_type, '') AS recommended_action, coalesce(rationale, '') AS rationale,
       if(model_source = 'telecom', 'review_queue', coalesce(channel, '')) AS channel,
       if(model_source = 'telecom', 'not_applicable', coalesce(experiment_group, 'treatment')) AS experiment_group,
       if(model_source = 'telecom', 'proposed', coalesce(status, 'queued')) AS status
FROM paired_predictions
WHERE batch_id <> 'api_request'
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY model_source)
    AND id = max(id) OVER (PARTITION BY model_source, batch_id, customer_id)
