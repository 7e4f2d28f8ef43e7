-- uses: rule_factors
-- Without the sentences.
SELECT * EXCLUDE (model_source, row_id) FROM rule_factors WHERE model_source = 'demo'
