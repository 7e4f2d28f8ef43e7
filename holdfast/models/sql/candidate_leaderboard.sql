-- uses: usable_validation_scores
WITH ranked AS (
    SELECT *, avg(churn) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_here,
           rank() OVER (PARTITION BY model_name ORDER BY score)
               + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM usable_validation_scores
    UNPIVOT (score FOR model_name IN (logistic_regression, random_forest, boosted_shallow, boosted_deep))
), measured AS (
    SELECT model_name,
           (avg(mid_rank) FILTER (churn = 1) - (sum(churn) + 1) / 2) / sum(1 - churn) AS roc_auc,
           avg(precision_here) FILTER (churn = 1) AS average_precision,
           coalesce(avg(churn) FILTER (score >= 0.5), 0) AS precision,
           avg((score >= 0.5)::INT) FILTER (churn = 1) AS recall,
           if(recall = 0, 0, 2 * precision * recall / (precision + recall)) AS f1
    FROM ranked GROUP BY model_name HAVING count(DISTINCT churn) = 2
)
SELECT model_name, (SELECT count(*) FROM usable_validation_scores) AS samples, measured.* EXCLUDE model_name,
       row_number() OVER (ORDER BY round(average_precision, 4) DESC, round(roc_auc, 4) DESC, place)::INT AS model_rank,
       model_rank = 1 AS is_best
FROM (VALUES ('logistic_regression', 1), ('random_forest', 2), ('boosted_shallow', 3), ('boosted_deep', 4))
    AS candidates(model_name, place)
LEFT JOIN measured USING (model_name)
