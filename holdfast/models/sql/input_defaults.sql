-- uses: customer_numbers, customer_categories, subscriber_values
SELECT model_source, feature, median(number) AS default_number, category AS default_text
FROM (
    SELECT 'demo' AS model_source, feature, number FROM customer_numbers
    UNION ALL BY NAME SELECT 'demo' AS model_source, feature, category FROM customer_categories
    UNION ALL BY NAME
    SELECT 'telecom' AS model_source, feature, number, category FROM subscriber_values WHERE dataset_split = 'train'
)
GROUP BY model_source, feature, category
QUALIFY row_number() OVER (PARTITION BY model_source, feature ORDER BY count(*) DESC, category) = 1
