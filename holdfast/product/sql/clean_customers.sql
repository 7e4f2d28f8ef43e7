-- uses: customer_deliveries, outlier_fences
SELECT customer_id, row_id, signup_date, churned_at,
       array_to_string([
           CASE WHEN regexp_matches(part, '\pL') THEN upper(part[1]) || lower(part[2:]) ELSE part END
           FOR part IN regexp_extract_all(coalesce(plan, 'Basic'), '\pL+|\PL+')
       ], '') AS plan,
       upper(coalesce(country, 'Unknown')) AS country,
       least(greatest(coalesce(monthly_revenue, fill_value), lower_fence), upper_fence) AS monthly_revenue,
       lower(coalesce(status, 'active')) AS status,
       lower(coalesce(acquisition_channel, 'unknown')) AS acquisition_channel
FROM customer_deliveries JOIN outlier_fences ON table_name = 'customers'
WHERE row_id = first_row_id AND customer_id IS NOT NULL
