-- uses: model_decisions
SELECT subject.id AS row_id, subject.customer_id, churn_probability, predicted_churn, risk_segment, recommended_action,
       rationale, channel, experiment_group, status
FROM model_decisions
JOIN (VALUES
    ('priority_retention_callback', 'Customer already shows retention friction and remains high risk.'),
    ('discount_offer', 'High-value customer with elevated churn probability.'),
    ('service_quality_outreach', 'High churn risk with likely service-quality friction.'),
    ('proactive_support_checkin', 'Call-quality issues and medium churn risk.'),
    ('loyalty_nudge', 'Medium churn risk; reinforce plan value before churn accelerates.'),
    ('upsell_or_cross_sell', 'Low churn risk; focus on account expansion.')
) AS rationales(recommended_action, rationale) USING (recommended_action)
WHERE subject.scope = 'holdout'
