-- uses: checked_requests, model_decisions, linear_factors, baseline_factors
SELECT request_id, model_source, customer_id, outcome, churn_probability, predicted_churn, risk_segment,
       recommended_action, channel, experiment_group, status,
       if(churn_probability IS NULL, NULL, coalesce(features, [])) AS risk_features
FROM checked_requests
LEFT JOIN (
    SELECT subject.id AS request_id, * EXCLUDE model_source FROM model_decisions WHERE subject.scope = 'request'
) USING (request_id)
LEFT JOIN (
    SELECT subject.id AS request_id, model_source, list(feature ORDER BY factor_rank) AS features
    FROM (
        SELECT 'demo' AS model_source, * FROM linear_factors
        UNION ALL BY NAME SELECT 'telecom' AS model_source, * FROM baseline_factors
    )
    WHERE subject.scope = 'request' AND kind = 'risk'
    GROUP BY ALL
) USING (request_id, model_source)
