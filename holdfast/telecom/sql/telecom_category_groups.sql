-- uses: telecom_typed_rows
WITH kept AS (
    SELECT feature, category
    FROM telecom_typed_rows UNPIVOT (category FOR feature IN (service_area, occupation, credit_rating, prizm_code))
    WHERE dataset_split = 'train'
    GROUP BY feature, category
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category)
        <= CASE feature WHEN 'service_area' THEN 25 WHEN 'occupation' THEN 12 ELSE 6 END
), folded AS (
    SELECT dataset_split, row_id, customer_id,
           if(('service_area', service_area) IN (FROM kept), service_area, 'Other') AS service_area_grouped,
           if(('occupation', occupation) IN (FROM kept), occupation, 'Other') AS occupation_grouped,
           if(('credit_rating', credit_rating) IN (FROM kept), credit_rating, 'Other') AS credit_rating_grouped,
           if(('prizm_code', prizm_code) IN (FROM kept), prizm_code, 'Other') AS prizm_code_grouped,
           marital_status, homeownership
    FROM telecom_typed_rows
)
SELECT * EXCLUDE (marital_status, homeownership), service_area_grouped[:3] AS service_area_prefix,
       credit_rating_grouped || '__' || prizm_code_grouped AS credit_prizm_combo,
       marital_status || '__' || homeownership AS marital_home_combo
FROM folded
