SELECT model_source, batch_id, risk_segment, count(*) AS predictions, count(DISTINCT customer_id) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY model_source, batch_id) AS share
FROM prediction_logs GROUP BY model_source, batch_id, risk_segment
