-- uses: paired_predictions
SELECT model_source, batch_id, experiment_group, count(*) AS predictions,
       count(*) FILTER (actual_churn IN (0, 1)) AS labelled,
       avg(actual_churn) FILTER (actual_churn IN (0, 1)) AS observed_churn,
       avg(churn_probability) FILTER (NOT isnan(churn_probability)) AS avg_predicted_risk
FROM paired_predictions
WHERE experiment_group IS NOT NULL
GROUP BY model_source, batch_id, experiment_group
QUALIFY count(*) OVER (PARTITION BY model_source, batch_id) > 1
