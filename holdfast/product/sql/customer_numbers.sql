-- uses: customer_feature_store
-- The 28 numeric features, one row per customer and feature.
SELECT * FROM (
    SELECT customer_id, target_churn, COLUMNS(* EXCLUDE (
        customer_id, target_churn, signup_date, snapshot_date, status,
        plan, country, acquisition_channel, cohort_month, customer_segment
    ))::DOUBLE
    FROM customer_feature_store
) UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (customer_id, target_churn))))
