SELECT model_source, batch_id,
       row_number() OVER (PARTITION BY model_source, batch_id ORDER BY predictions DESC, recommended_action)::INT
           AS action_rank,
       recommended_action, predictions
FROM (
    SELECT model_source, batch_id, coalesce(recommended_action, '') AS recommended_action, count(*) AS predictions
    FROM prediction_logs GROUP BY ALL
)
QUALIFY action_rank <= 10
