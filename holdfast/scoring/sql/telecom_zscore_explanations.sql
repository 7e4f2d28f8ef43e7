-- uses: baseline_factors
-- Without the sentences.
SELECT subject.id AS row_id, kind, factor_rank, subject.customer_id, feature, impact, is_fallback
FROM baseline_factors WHERE subject.scope = 'holdout'
