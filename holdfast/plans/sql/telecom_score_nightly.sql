-- uses: telecom_feature_lookup, telecom_score_holdout, telecom_zscore_explanations
SELECT subscriber.customer_id, '20260115_040000' AS batch_id, 'telecom' AS model_source,
       round(churn_probability, 4) AS churn_probability, risk_segment, recommended_action, rationale, channel,
       experiment_group, status, churn AS actual_churn, coalesce(features, []) AS risk_features
FROM telecom_feature_lookup AS subscriber
JOIN telecom_score_holdout USING (row_id)
LEFT JOIN (
    SELECT row_id, list(feature ORDER BY factor_rank) AS features
    FROM telecom_zscore_explanations WHERE kind = 'risk' GROUP BY row_id
) USING (row_id)
WHERE dataset_split = 'holdout'
