-- uses: usable_validation_scores
-- Every weighting's confusion counts at each of its scores. A weight of ten tenths is a single model.
WITH weightings AS (
    SELECT [a, b, c, 10 - a - b - c]::INT[] AS weights
    FROM (SELECT code // 121 AS a, code // 11 % 11 AS b, code % 11 AS c FROM range(1331) AS codes(code))
    WHERE a + b + c <= 10
), counted AS (
    SELECT weights, round((weights[1] * logistic_regression + weights[2] * random_forest
               + weights[3] * boosted_shallow + weights[4] * boosted_deep) / 10, 9) AS score,
           count(*) FILTER (churn = 1) AS churned, count(*) FILTER (churn = 0) AS retained
    FROM (SELECT *, unnest((SELECT list(weights) FROM weightings)) AS weights FROM usable_validation_scores)
    GROUP BY ALL
)
SELECT *, sum(churned) OVER downwards AS tp, sum(retained) OVER downwards AS fp,
       sum(churned) OVER whole AS all_churned, sum(retained) OVER whole AS all_retained
FROM counted
WINDOW downwards AS (PARTITION BY weights ORDER BY score DESC), whole AS (PARTITION BY weights)
QUALIFY all_churned > 0 AND all_retained > 0
