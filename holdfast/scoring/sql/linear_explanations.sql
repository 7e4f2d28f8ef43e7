-- uses: linear_factors
-- Without the sentences.
SELECT subject.customer_id, * EXCLUDE subject FROM linear_factors WHERE subject.scope = 'customer'
