-- uses: subscriber_values
WITH train AS (
    SELECT *, median(number) OVER (PARTITION BY feature) AS middle FROM subscriber_values WHERE dataset_split = 'train'
), learned AS (
    SELECT feature, middle, avg(coalesce(number, middle)) AS mean, stddev_pop(coalesce(number, middle)) AS std,
           list(DISTINCT category) AS seen
    FROM train GROUP BY ALL
)
SELECT row_id, feature, category,
       coalesce(if(category IS NULL, (coalesce(number, middle) - mean) / if(std = 0, 1, std),
                   list_contains(seen, category)::DOUBLE), 0) AS value
FROM subscriber_values LEFT JOIN learned USING (feature)
WHERE dataset_split = 'holdout'
