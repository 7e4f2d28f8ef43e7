-- uses: customer_feature_store, model_decisions, linear_explanations
-- Without the rationale, which is made of sentences.
SELECT customer_id, '20260115_020000' AS batch_id, model_source, churn_probability, predicted_churn,
       0.5::DOUBLE AS decision_threshold, risk_segment, recommended_action, channel, experiment_group, decision.status,
       target_churn AS actual_churn, coalesce(features, []) AS risk_features
FROM (SELECT subject.customer_id, * FROM model_decisions WHERE subject.scope = 'customer') AS decision
JOIN customer_feature_store USING (customer_id)
LEFT JOIN (
    SELECT customer_id, list(feature ORDER BY factor_rank) AS features
    FROM linear_explanations WHERE kind = 'risk' GROUP BY customer_id
) USING (customer_id)
