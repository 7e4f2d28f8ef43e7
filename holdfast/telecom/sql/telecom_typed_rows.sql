WITH files AS (
    SELECT 'train' AS dataset_split, * FROM telecom_train
    UNION ALL BY NAME
    SELECT 'holdout' AS dataset_split, * FROM telecom_holdout
), numbers AS (
    SELECT dataset_split, row_id, try_cast(regexp_extract(COLUMNS([
        'monthly_revenue', 'monthly_minutes', 'total_recurring_charge', 'director_assisted_calls', 'overage_minutes',
        'roaming_calls', 'perc_change_minutes', 'perc_change_revenues', 'dropped_calls', 'blocked_calls',
        'unanswered_calls', 'customer_care_calls', 'threeway_calls', 'received_calls', 'outbound_calls',
        'inbound_calls', 'peak_calls_in_out', 'off_peak_calls_in_out', 'dropped_blocked_calls',
        'call_forwarding_calls', 'call_waiting_calls', 'months_in_service', 'unique_subs', 'active_subs', 'handsets',
        'handset_models', 'current_equipment_days', 'age_hh1', 'age_hh2', 'retention_calls',
        'retention_offers_accepted', 'referrals_made_by_subscriber', 'income_group', 'adjustments_to_credit_rating',
        'handset_price'
    ]), '^\s*([-+.0-9eE]+)\s*$', 1) AS DOUBLE)
    FROM files
), categories AS (
    SELECT dataset_split, row_id, regexp_replace(COLUMNS([
        'service_area', 'children_in_hh', 'handset_refurbished', 'handset_web_capable', 'truck_owner', 'rv_owner',
        'homeownership', 'buys_via_mail_order', 'responds_to_mail_offers', 'opt_out_mailings', 'non_us_travel',
        'owns_computer', 'has_credit_card', 'new_cellphone_user', 'not_new_cellphone_user', 'owns_motorcycle',
        'made_call_to_retention_team', 'credit_rating', 'prizm_code', 'occupation', 'marital_status'
    ]), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM files
)
SELECT *
FROM (SELECT dataset_split, row_id, customer_id, CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn FROM files)
JOIN (
    SELECT dataset_split, row_id,
           nullif(nullif(COLUMNS(* EXCLUDE (dataset_split, row_id)), 'inf'::DOUBLE), '-inf'::DOUBLE)
    FROM numbers
) USING (dataset_split, row_id)
JOIN (
    SELECT dataset_split, row_id,
           regexp_replace(coalesce(COLUMNS(* EXCLUDE (dataset_split, row_id)), ''), '^(nan|NaN|)$', 'Unknown')
    FROM categories
) USING (dataset_split, row_id)
