-- uses: telecom_typed_rows
SELECT dataset_split, row_id, customer_id,
       monthly_revenue - total_recurring_charge AS monthly_margin,
       list_sum([0, dropped_calls, blocked_calls, unanswered_calls, customer_care_calls]) AS call_problem_volume,
       list_sum([0, received_calls, outbound_calls, inbound_calls]) AS usage_mix_total,
       list_sum([usage_mix_total, peak_calls_in_out, off_peak_calls_in_out]) AS total_call_events,
       list_sum([retention_calls, retention_offers_accepted, (made_call_to_retention_team = 'Yes')::DOUBLE])
           AS retention_pressure_score,
       abs(coalesce(age_hh1, 0) - coalesce(age_hh2, 0)) AS household_age_gap,
       overage_minutes / (abs(monthly_minutes) + 1) AS overage_ratio,
       call_problem_volume / (abs(monthly_minutes) + 1) AS call_problem_rate,
       monthly_revenue / (abs(monthly_minutes) + 1) AS revenue_per_minute,
       customer_care_calls / nullif(total_call_events + 1, 0) AS customer_care_rate,
       dropped_calls / nullif(total_call_events + 1, 0) AS dropped_rate,
       blocked_calls / nullif(total_call_events + 1, 0) AS blocked_rate,
       unanswered_calls / nullif(total_call_events + 1, 0) AS unanswered_rate,
       current_equipment_days / nullif(30.4 * months_in_service + 1, 0) AS equipment_tenure_ratio,
       retention_offers_accepted / nullif(retention_calls + 1, 0) AS retention_offer_rate,
       active_subs / nullif(unique_subs + 1, 0) AS active_sub_ratio,
       handset_models / nullif(handsets + 1, 0) AS handset_model_density,
       monthly_minutes / nullif(months_in_service + 1, 0) AS minutes_per_month_service,
       monthly_revenue / nullif(months_in_service + 1, 0) AS revenue_per_month_service
FROM telecom_typed_rows
