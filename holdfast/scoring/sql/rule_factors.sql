-- uses: customer_numbers, subscriber_values
WITH rules(model_source, kind, place, feature, comparison, quartile, fallback) AS (VALUES
    ('demo', 'risk', 1, 'recency_days', '>=', 3, 14), ('demo', 'risk', 2, 'sessions_last_30d', '<=', 1, 6),
    ('demo', 'risk', 3, 'feature_adoption_ratio', '<=', 1, 0.35), ('demo', 'risk', 4, 'tickets_90d', '>=', 3, 2),
    ('demo', 'risk', 5, 'activity_trend_slope', '<', NULL, 0),
    ('demo', 'protective', 1, 'engagement_score', '>=', 3, 35),
    ('demo', 'protective', 2, 'feature_adoption_ratio', '>=', 3, 0.65),
    ('demo', 'protective', 3, 'avg_ticket_csat', '>=', 3, 4),
    ('demo', 'protective', 4, 'avg_payment_delay_days', '<=', 1, 1),
    ('telecom', 'risk', 1, 'perc_change_minutes', '<', NULL, -50),
    ('telecom', 'risk', 2, 'perc_change_revenues', '<', NULL, -10),
    ('telecom', 'risk', 3, 'call_problem_rate', '>=', 3, 0.12),
    ('telecom', 'risk', 4, 'retention_pressure_score', '>', NULL, 0),
    ('telecom', 'risk', 5, 'current_equipment_days', '>=', 3, 600),
    ('telecom', 'risk', 6, 'monthly_margin', '<=', 1, 0),
    ('telecom', 'protective', 1, 'months_in_service', '>=', 3, 50),
    ('telecom', 'protective', 2, 'monthly_revenue', '>=', 3, 60),
    ('telecom', 'protective', 3, 'call_problem_rate', '<=', 1, 0.03),
    ('telecom', 'protective', 4, 'active_sub_ratio', '>=', NULL, 1)
), compared AS (
    SELECT *, quantile_cont(number, [0.25, 0.5, 0.75]) OVER (PARTITION BY model_source, kind, place) AS quartiles,
           round(coalesce(number, 0), 9) - round(coalesce(nullif(quartiles[quartile], 0), fallback), 9) AS excess,
           CASE comparison WHEN '<' THEN excess < 0 WHEN '<=' THEN excess <= 0 WHEN '>' THEN excess > 0
                ELSE excess >= 0 END AS holds
    FROM (
        SELECT 'demo' AS model_source, NULL AS row_id, customer_id, feature, number FROM customer_numbers
        UNION ALL
        SELECT 'telecom', row_id, customer_id, feature, number FROM subscriber_values WHERE dataset_split = 'holdout'
    )
    JOIN rules USING (model_source, feature)
)
SELECT model_source, row_id, customer_id,
       coalesce(list(feature ORDER BY place) FILTER (holds AND kind = 'risk'), [])[:3] AS risk_features,
       coalesce(list(feature ORDER BY place) FILTER (holds AND kind = 'protective'), [])[:3] AS protective_features
FROM compared GROUP BY model_source, row_id, customer_id
