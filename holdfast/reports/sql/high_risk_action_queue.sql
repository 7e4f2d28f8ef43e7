-- uses: latest_prediction_report
SELECT model_source, customer_id,
       row_number() OVER (PARTITION BY model_source
           ORDER BY isnan(churn_probability), churn_probability DESC, customer_id) AS queue_position,
       churn_probability, recommended_action, rationale, channel, experiment_group, status, actual_churn
FROM latest_prediction_report WHERE risk_segment = 'high_risk'
