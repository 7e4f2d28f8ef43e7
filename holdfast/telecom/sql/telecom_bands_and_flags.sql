-- uses: telecom_typed_rows, telecom_usage_ratios
WITH subscribers AS (
    SELECT *, coalesce(months_in_service, 0) AS months, coalesce(current_equipment_days, -1) AS days,
           round(quantile_cont(monthly_minutes, 0.75) FILTER (dataset_split = 'train') OVER (), 9) AS many_minutes,
           round(quantile_cont(monthly_revenue, 0.25) FILTER (dataset_split = 'train') OVER (), 9) AS low_revenue,
           round(quantile_cont(monthly_revenue, 0.75) FILTER (dataset_split = 'train') OVER (), 9) AS high_revenue,
           round(quantile_cont(call_problem_volume, 0.75) FILTER (dataset_split = 'train') OVER (), 9) AS many_problems
    FROM telecom_typed_rows JOIN (SELECT * EXCLUDE customer_id FROM telecom_usage_ratios) USING (dataset_split, row_id)
)
SELECT dataset_split, row_id, customer_id,
       CASE WHEN months <= -1 OR months > 120 THEN 'nan' WHEN months <= 6 THEN '0_6m' WHEN months <= 12 THEN '7_12m'
            WHEN months <= 24 THEN '13_24m' WHEN months <= 48 THEN '25_48m' ELSE '49m_plus' END AS service_tenure_band,
       CASE WHEN days <= -2 OR days > 9999 THEN 'nan' WHEN days <= 30 THEN 'unknown_or_new' WHEN days <= 90 THEN '1_3m'
            WHEN days <= 180 THEN '3_6m' WHEN days <= 365 THEN '6_12m' ELSE '12m_plus' END AS equipment_age_bucket,
       if(round(monthly_minutes, 9) > many_minutes AND round(monthly_revenue, 9) < low_revenue, 1, 0)
           AS high_usage_low_revenue_flag,
       if(retention_calls > 0 AND retention_offers_accepted = 0, 1, 0) AS retention_but_no_accept_flag,
       if(round(monthly_revenue, 9) >= high_revenue, 1, 0) AS high_value_customer,
       if(round(call_problem_volume, 9) >= many_problems, 1, 0) AS high_call_problem_flag
FROM subscribers
