-- uses: telecom_typed_rows, telecom_usage_ratios, telecom_category_groups, telecom_bands_and_flags
SELECT telecom_typed_rows.*, telecom_usage_ratios.* EXCLUDE (dataset_split, row_id, customer_id),
       (handset_price IS NULL)::INT AS handset_price_missing,
       (age_hh1 IS NULL)::INT AS age_hh1_missing,
       (age_hh2 IS NULL)::INT AS age_hh2_missing,
       (perc_change_minutes IS NULL)::INT AS perc_change_minutes_missing,
       (perc_change_revenues IS NULL)::INT AS perc_change_revenues_missing,
       (monthly_revenue IS NULL)::INT AS monthly_revenue_missing,
       (monthly_minutes IS NULL)::INT AS monthly_minutes_missing,
       telecom_category_groups.* EXCLUDE (dataset_split, row_id, customer_id),
       telecom_bands_and_flags.* EXCLUDE (dataset_split, row_id, customer_id)
FROM telecom_typed_rows
JOIN telecom_usage_ratios USING (dataset_split, row_id)
JOIN telecom_category_groups USING (dataset_split, row_id)
JOIN telecom_bands_and_flags USING (dataset_split, row_id)
