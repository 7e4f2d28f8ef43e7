-- uses: model_terms
WITH scored AS (
    SELECT subject, model_source, sum(contribution) AS logit, 1 / (1 + exp(least(-logit, 700))) AS churn_probability,
           (churn_probability >= 0.5)::INT AS predicted_churn,
           CASE WHEN churn_probability >= 0.7 THEN 'high_risk' WHEN churn_probability >= 0.4 THEN 'medium_risk'
                ELSE 'low_risk' END AS risk_segment,
           map(list(feature), list(value)) AS input, max(text) FILTER (feature = 'customer_segment') AS segment,
           md5(subject.customer_id || if(subject.scope = 'request', ':api_request', ':20260115_020000')) AS digest
    FROM model_terms GROUP BY subject, model_source
), placed AS (
    SELECT *, list_reduce([('0x' || digit)::INT FOR digit IN string_split(digest, '')],
                          lambda rest, digit: (rest * 16 + digit) % 100) AS bucket
    FROM scored
)
SELECT * EXCLUDE (input, segment, digest, bucket),
       CASE WHEN model_source = 'telecom' THEN 'not_applicable' WHEN bucket < 50 THEN 'control' ELSE 'treatment' END
           AS experiment_group,
       CASE WHEN model_source = 'telecom' THEN 'proposed'
            WHEN bucket < 50 AND risk_segment <> 'low_risk' THEN 'suppressed' ELSE 'queued' END AS status,
       if(status = 'suppressed', 'holdout_control', CASE model_source || ' ' || risk_segment
           WHEN 'demo high_risk' THEN CASE
               WHEN input['payment_risk_flag'] = 1 THEN 'discount_offer'
               WHEN input['support_risk_flag'] = 1 THEN 'support_outreach'
               WHEN input['feature_adoption_ratio'] < 0.35 THEN 'onboarding_reactivation' ELSE 'executive_checkin' END
           WHEN 'demo medium_risk' THEN CASE
               WHEN input['activity_decay_flag'] = 1 THEN 'reminder_email'
               WHEN input['feature_adoption_ratio'] < 0.5 THEN 'feature_nudge' ELSE 'value_recap' END
           WHEN 'demo low_risk' THEN if(segment = 'power_user', 'upsell_opportunity', 'loyalty_nurture')
           WHEN 'telecom high_risk' THEN CASE
               WHEN input['retention_pressure_score'] > 0 THEN 'priority_retention_callback'
               WHEN input['monthly_margin'] > 20 THEN 'discount_offer' ELSE 'service_quality_outreach' END
           WHEN 'telecom medium_risk'
               THEN if(input['high_call_problem_flag'] = 1, 'proactive_support_checkin', 'loyalty_nudge')
           ELSE 'upsell_or_cross_sell' END) AS recommended_action,
       CASE WHEN model_source = 'telecom' THEN 'review_queue' WHEN status = 'suppressed' THEN 'none'
            WHEN recommended_action IN ('support_outreach', 'executive_checkin') THEN 'phone'
            WHEN recommended_action = 'feature_nudge' THEN 'in_app' ELSE 'email' END AS channel
FROM placed
