-- uses: clean_customers, usage_by_customer_id
SELECT customer_id, coalesce(weekly_sessions, [0, 0, 0, 0, 0, 0, 0, 0]) AS weekly_sessions,
       coalesce(list_sum([(place - 4.5e0) * sessions FOR sessions, place IN weekly_sessions]) / 42, 0)
           AS activity_trend_slope
FROM clean_customers LEFT JOIN usage_by_customer_id USING (customer_id)
