-- uses: blend_curves
SELECT weights[1] AS w_logistic, weights[2] AS w_forest, weights[3] AS w_shallow, weights[4] AS w_deep,
       average_precision, row_number() OVER (ORDER BY round(average_precision, 9) DESC, weights) = 1 AS is_best
FROM (SELECT weights, sum(churned / all_churned * tp / (tp + fp)) AS average_precision FROM blend_curves GROUP BY ALL)
