-- uses: rule_factors
-- Without the sentences.
SELECT * EXCLUDE model_source FROM rule_factors WHERE model_source = 'telecom'
