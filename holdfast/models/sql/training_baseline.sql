-- uses: customer_numbers
SELECT feature, avg(number) AS mean, stddev_pop(number) AS std,
       quantile_cont(number, 0.1) AS p10, quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
       quantile_cont(number, 0.75) AS p75, quantile_cont(number, 0.9) AS p90,
       1 - count(number) / count(*) AS missing_rate
FROM customer_numbers GROUP BY feature
