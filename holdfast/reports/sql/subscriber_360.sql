-- uses: telecom_prepare_datasets, telecom_feature_lookup, latest_prediction_report
SELECT customer_id, credit_rating_grouped, months_in_service, service_tenure_band, monthly_revenue, monthly_margin,
       call_problem_rate, equipment_age_bucket, churn_probability, coalesce(risk_segment, 'unknown') AS risk_segment,
       coalesce(recommended_action, 'review') AS recommended_action, coalesce(rationale, '') AS rationale,
       row_number() OVER (ORDER BY if(isnan(churn_probability), NULL, churn_probability) DESC NULLS LAST, customer_id)
           AS risk_rank
FROM (FROM telecom_prepare_datasets SEMI JOIN telecom_feature_lookup USING (dataset_split, row_id))
LEFT JOIN (FROM latest_prediction_report WHERE model_source = 'telecom') USING (customer_id)
