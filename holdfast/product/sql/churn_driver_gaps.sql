-- uses: customer_numbers
SELECT *, row_number() OVER (ORDER BY round(abs(gap), 4) DESC NULLS LAST, feature)::INT AS driver_rank
FROM (
    SELECT feature, avg(number) FILTER (target_churn = 1) AS mean_churned,
           avg(number) FILTER (target_churn = 0) AS mean_retained, mean_churned - mean_retained AS gap
    FROM customer_numbers GROUP BY feature
)
