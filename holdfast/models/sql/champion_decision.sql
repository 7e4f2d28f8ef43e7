-- uses: blend_curves, blend_weight_search, candidate_leaderboard
WITH champion AS (
    SELECT greatest(w_logistic, w_forest, w_shallow, w_deep) < 10
               AND blend.average_precision >= round(single.average_precision, 4) AS blends,
           if(blends, 'weighted_blend', model_name) AS champion_model,
           if(blends, [w_logistic, w_forest, w_shallow, w_deep], [
               if(name = model_name, 10, 0)
               FOR name IN ['logistic_regression', 'random_forest', 'boosted_shallow', 'boosted_deep']
           ]) AS weights
    FROM blend_weight_search AS blend JOIN candidate_leaderboard AS single USING (is_best)
    WHERE is_best
)
SELECT champion_model, weights[1] AS w_logistic, weights[2] AS w_forest, weights[3] AS w_shallow, weights[4] AS w_deep,
       score AS decision_threshold,
       sum(churned * (all_retained - fp + retained / 2)) OVER () / all_churned / all_retained AS roc_auc,
       sum(churned * tp / (tp + fp)) OVER () / all_churned AS average_precision,
       tp / (tp + fp) AS precision, tp / all_churned AS recall, 2 * tp / (tp + fp + all_churned) AS f1
FROM champion JOIN blend_curves USING (weights)
ORDER BY f1 DESC, score
LIMIT 1
