-- uses: rule_explanations, latest_prediction_report, parse_saved_explanations
SELECT customer_id, if(saved IS NULL, 'rule_based', 'saved_model_explanation') AS explanation_mode,
       coalesce(saved, risk_features) AS risk_features, protective_features
FROM rule_explanations
LEFT JOIN (
    SELECT customer_id, list(feature ORDER BY factor_rank)[:3] AS saved
    FROM parse_saved_explanations
    WHERE id IN (SELECT prediction_id FROM latest_prediction_report WHERE model_source = 'demo')
    GROUP BY customer_id
) USING (customer_id)
