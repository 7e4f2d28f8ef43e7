-- uses: model_terms
SELECT subject, if(contribution > 0, 'risk', 'protective') AS kind,
       row_number() OVER (PARTITION BY subject, contribution > 0 ORDER BY abs(contribution) DESC, feature)::INT
           AS factor_rank,
       feature, contribution AS impact
FROM model_terms
WHERE model_source = 'demo' AND kind <> 'intercept' AND contribution <> 0
QUALIFY factor_rank <= 3
