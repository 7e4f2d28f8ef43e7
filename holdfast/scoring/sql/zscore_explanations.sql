-- uses: baseline_factors
-- Without the sentences.
SELECT subject.customer_id, * EXCLUDE subject FROM baseline_factors WHERE subject.scope = 'customer'
