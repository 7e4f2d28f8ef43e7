SELECT * FROM validation_scores
WHERE churn IN (0, 1) AND logistic_regression BETWEEN 0 AND 1 AND random_forest BETWEEN 0 AND 1
  AND boosted_shallow BETWEEN 0 AND 1 AND boosted_deep BETWEEN 0 AND 1
