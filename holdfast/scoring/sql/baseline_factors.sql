-- uses: model_terms
WITH watched AS (
    SELECT subject, feature, importance, side * (value - mean) / greatest(std, 1e-6) AS risky_deviations
    FROM model_terms
    JOIN (VALUES
        ('demo', 'recency_days', 1), ('demo', 'avg_payment_delay_days', 1), ('demo', 'tickets_90d', 1),
        ('demo', 'sessions_last_30d', -1), ('demo', 'feature_adoption_ratio', -1), ('demo', 'activity_trend_slope', -1),
        ('telecom', 'call_problem_rate', 1), ('telecom', 'current_equipment_days', 1),
        ('telecom', 'retention_pressure_score', 1), ('telecom', 'perc_change_minutes', -1),
        ('telecom', 'perc_change_revenues', -1), ('telecom', 'monthly_margin', -1),
        ('telecom', 'months_in_service', -1), ('telecom', 'revenue_per_minute', -1)
    ) AS sides(model_source, feature, side) USING (model_source, feature)
    WHERE kind = 'numeric'
)
SELECT subject, kind,
       row_number() OVER (PARTITION BY subject, kind ORDER BY importance DESC, feature)::INT AS factor_rank,
       feature, if(is_fallback, 1, abs(risky_deviations)) * importance AS impact, is_fallback
FROM (
    SELECT *, if(risky_deviations > 0, 'risk', 'protective') AS kind, false AS is_fallback
    FROM watched WHERE abs(risky_deviations) >= 0.5
    UNION ALL
    SELECT *, 'risk', true FROM watched QUALIFY max(risky_deviations) OVER (PARTITION BY subject) < 0.5
)
QUALIFY factor_rank <= 3
