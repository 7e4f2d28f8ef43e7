-- uses: clean_customers, engagement_risk_signals, customer_segments
SELECT customer_id, signup_date, plan, country, monthly_revenue, status, acquisition_channel,
       TIMESTAMP '2026-01-15' AS snapshot_date, coalesce(strftime(signup_date, '%Y-%m'), 'NaT') AS cohort_month,
       if(signup_date IS NULL, NULL, greatest((epoch_us(snapshot_date) - epoch_us(signup_date)) // 86400000000, 1))
           AS tenure_days,
       activity_features.* EXCLUDE customer_id, activity_trend_slope, payment_features.* EXCLUDE customer_id,
       support_features.* EXCLUDE customer_id, engagement_risk_signals.* EXCLUDE customer_id,
       customer_segment, (status = 'churned')::INT AS target_churn
FROM clean_customers
JOIN activity_features USING (customer_id)
JOIN activity_trend USING (customer_id)
JOIN payment_features USING (customer_id)
JOIN support_features USING (customer_id)
JOIN engagement_risk_signals USING (customer_id)
JOIN customer_segments USING (customer_id)
