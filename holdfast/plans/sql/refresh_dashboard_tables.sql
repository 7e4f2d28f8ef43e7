-- uses: portfolio_kpis, cohort_plan_churn, cohort_trend, segment_profile, customer_360, merged_explanations
-- uses: risk_segment_distribution, risk_histogram, action_mix, ab_test_monitor
-- uses: high_risk_action_queue, telecom_risk_heatmap
SELECT 'portfolio_kpis' AS view_name, count(*) AS row_count FROM portfolio_kpis
UNION ALL SELECT 'cohort_plan_churn', count(*) FROM cohort_plan_churn
UNION ALL SELECT 'cohort_trend', count(*) FROM cohort_trend
UNION ALL SELECT 'segment_profile', count(*) FROM segment_profile
UNION ALL SELECT 'customer_360', count(*) FROM customer_360
UNION ALL SELECT 'merged_explanations', count(*) FROM merged_explanations
UNION ALL SELECT 'risk_segment_distribution', count(*) FROM risk_segment_distribution
UNION ALL SELECT 'risk_histogram', count(*) FROM risk_histogram
UNION ALL SELECT 'action_mix', count(*) FROM action_mix
UNION ALL SELECT 'ab_test_monitor', count(*) FROM ab_test_monitor
UNION ALL SELECT 'high_risk_action_queue', count(*) FROM high_risk_action_queue
UNION ALL SELECT 'telecom_risk_heatmap', count(*) FROM telecom_risk_heatmap
