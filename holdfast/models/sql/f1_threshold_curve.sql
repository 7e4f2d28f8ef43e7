-- uses: usable_validation_scores
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1 AS is_best
FROM (
    SELECT model_name, threshold, tp AS true_positives, fp AS false_positives, tp / (tp + fp) AS precision,
           if(churners = 0, 0, tp / churners) AS recall, 2 * tp / (tp + fp + churners) AS f1
    FROM (
        SELECT DISTINCT model_name, threshold, count(*) FILTER (churn = 1) OVER downwards AS tp,
               count(*) FILTER (churn = 0) OVER downwards AS fp,
               count(*) FILTER (churn = 1) OVER (PARTITION BY model_name) AS churners
        FROM usable_validation_scores
        UNPIVOT (threshold FOR model_name IN (logistic_regression, random_forest, boosted_shallow, boosted_deep))
        WINDOW downwards AS (PARTITION BY model_name ORDER BY threshold DESC)
    )
)
