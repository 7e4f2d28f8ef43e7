SELECT model_source, batch_id, count(*) AS predictions, count(*) FILTER (risk_segment = 'high_risk') AS high_risk,
       avg(churn_probability) AS avg_predicted_risk,
       count(*) FILTER (actual_churn = 1 AND churn_probability >= 0.5) AS true_positives,
       count(*) FILTER (actual_churn = 0 AND churn_probability >= 0.5) AS false_positives,
       count(*) FILTER (actual_churn = 0 AND churn_probability < 0.5) AS true_negatives,
       count(*) FILTER (actual_churn = 1 AND churn_probability < 0.5) AS false_negatives,
       avg((churn_probability - actual_churn) ^ 2) FILTER (actual_churn IN (0, 1)) AS brier_score
FROM prediction_logs WHERE churn_probability BETWEEN 0 AND 1 GROUP BY ALL
