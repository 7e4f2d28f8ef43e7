-- uses: customer_feature_store, latest_prediction_report
SELECT customer_id, plan, customer_segment, engagement_score, recency_days, sessions_last_30d, feature_adoption_ratio,
       tickets_90d, churn_probability, coalesce(risk_segment, 'unknown') AS risk_segment,
       coalesce(recommended_action, 'review') AS recommended_action, coalesce(rationale, '') AS rationale,
       row_number() OVER (ORDER BY if(isnan(churn_probability), NULL, churn_probability) DESC NULLS LAST, customer_id)
           AS risk_rank
FROM customer_feature_store
LEFT JOIN (FROM latest_prediction_report WHERE model_source = 'demo') USING (customer_id)
