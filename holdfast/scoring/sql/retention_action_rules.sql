-- uses: model_decisions
SELECT subject.customer_id, risk_segment, action_type, channel, payload_key, payload_value, experiment_group, status
FROM model_decisions
JOIN (VALUES
    ('discount_offer', 'offer_percent', '15'), ('support_outreach', 'owner', 'customer_success'),
    ('onboarding_reactivation', 'journey', 'feature_adoption'), ('executive_checkin', 'owner', 'retention_team'),
    ('reminder_email', 'template', 'usage_drop_detected'), ('feature_nudge', 'feature_pack', 'high_value_features'),
    ('value_recap', 'template', 'roi_summary'), ('upsell_opportunity', 'offer', 'premium_addon'),
    ('loyalty_nurture', 'template', 'customer_story'),
    ('holdout_control', 'note', 'A/B control group - no intervention')
) AS payloads(action_type, payload_key, payload_value) ON action_type = recommended_action
WHERE subject.scope = 'customer'
