-- uses: customer_feature_store
-- The 5 categorical features, one row per customer and feature.
SELECT customer_id, feature, category
FROM customer_feature_store
UNPIVOT (category FOR feature IN (plan, country, acquisition_channel, cohort_month, customer_segment))
