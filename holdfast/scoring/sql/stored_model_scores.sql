-- uses: model_decisions
SELECT subject.customer_id, logit, churn_probability, predicted_churn
FROM model_decisions WHERE subject.scope = 'customer'
