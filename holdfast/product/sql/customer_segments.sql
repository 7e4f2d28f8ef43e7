-- uses: activity_features
SELECT customer_id,
       CASE WHEN sessions_last_30d >= sessions_cutoff AND frequency_per_week >= frequency_cutoff - 1e-12
                 AND feature_adoption_ratio >= 0.6 THEN 'power_user'
            WHEN recency_days > 21 OR sessions_last_30d <= 1 THEN 'dormant_user'
            ELSE 'active_user' END AS customer_segment,
       sessions_cutoff, frequency_cutoff
FROM (
    SELECT *, quantile_cont(sessions_last_30d, 0.75) OVER () AS sessions_cutoff,
           quantile_cont(frequency_per_week, 0.75) OVER () AS frequency_cutoff
    FROM activity_features
)
