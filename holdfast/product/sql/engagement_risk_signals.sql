-- uses: activity_features, activity_trend, payment_features, support_features
SELECT customer_id, recency_days AS rfm_recency, sessions_last_30d + frequency_per_week AS rfm_frequency,
       monetary_value_90d AS rfm_monetary,
       0.35e0 * sessions_last_30d + 0.2e0 * active_days_last_30d + 30 * feature_adoption_ratio
           + 0.5 * avg_events_per_session + 2 * activity_trend_slope AS engagement_score,
       (activity_trend_slope < 0 AND recency_days > 14)::INT AS activity_decay_flag,
       (avg_payment_delay_days > 5 OR failed_transactions_180d >= 2)::INT AS payment_risk_flag,
       (tickets_90d >= 2 AND avg_resolution_hours > 48)::INT AS support_risk_flag,
       0.35e0 * least(recency_days, 60) / 60 + 0.2 * greatest(1 - feature_adoption_ratio, 0)
           + 0.15e0 * least(failed_transactions_180d, 3) / 3 + 0.1 * least(avg_payment_delay_days, 20) / 20
           + 0.1e0 * least(tickets_90d, 4) / 4 + 0.1e0 * activity_decay_flag AS churn_risk_heuristic
FROM activity_features
JOIN activity_trend USING (customer_id)
JOIN payment_features USING (customer_id)
JOIN support_features USING (customer_id)
