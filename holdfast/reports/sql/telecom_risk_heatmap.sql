-- uses: telecom_prepare_datasets, latest_prediction_report
SELECT is_total, if(is_total, 'ALL', credit_rating_grouped) AS credit_rating_grouped, service_tenure_band,
       count(*) AS subscribers, count(risk) AS scored, avg(risk) AS avg_risk
FROM (
    SELECT *, if(isnan(churn_probability), NULL, churn_probability) AS risk, unnest([false, true]) AS is_total
    FROM telecom_prepare_datasets
    LEFT JOIN (FROM latest_prediction_report WHERE model_source = 'telecom') USING (customer_id)
    WHERE dataset_split = 'holdout'
)
GROUP BY ALL
