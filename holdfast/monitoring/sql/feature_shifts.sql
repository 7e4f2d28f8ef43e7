-- uses: customer_numbers, subscriber_values
-- Three comparisons: each source against its stored baseline, and the holdout against the training file.
WITH populations AS (
    SELECT population, feature, coalesce(avg(number), 0) AS mean, coalesce(stddev_pop(number), 1) AS std,
           (count(*) - count(number)) / count(*) AS missing_rate
    FROM (
        SELECT 'customers' AS population, feature, number FROM customer_numbers
        UNION ALL SELECT dataset_split, feature, number FROM subscriber_values WHERE category IS NULL
    )
    GROUP BY ALL
    UNION ALL
    SELECT model_source, feature, mean, std, missing_rate FROM model_features
    WHERE kind = 'numeric' AND model_source IN ('demo', 'telecom')
), shifts AS (
    SELECT earlier.population AS baseline, feature, earlier.mean AS baseline_mean, later.mean AS current_mean,
           abs(later.mean - earlier.mean) / greatest(earlier.std, 1e-6) AS standardized_shift,
           earlier.missing_rate AS baseline_missing_rate, later.missing_rate AS current_missing_rate,
           abs(later.missing_rate - earlier.missing_rate) AS missing_rate_shift,
           standardized_shift >= 0.5 OR missing_rate_shift >= 0.1 AS drift_flag, earlier.std AS baseline_std
    FROM populations AS earlier JOIN populations AS later USING (feature)
    WHERE (earlier.population, later.population)
        IN (('demo', 'customers'), ('telecom', 'holdout'), ('train', 'holdout'))
)
SELECT * EXCLUDE baseline_std,
       row_number() OVER (PARTITION BY baseline ORDER BY
           drift_flag DESC, round(standardized_shift, 4) DESC, round(missing_rate_shift, 4) DESC, feature
       )::INT AS drift_rank,
       baseline_std
FROM shifts
