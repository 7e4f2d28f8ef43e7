-- uses: clean_customers, clean_activity_events, clean_transactions, clean_support_tickets
WITH members AS (
    SELECT * FROM (
        SELECT customer_id, signup_date, unnest(['2025-11-15', '2025-12-15', '2026-01-15'])::TIMESTAMP AS as_of
        FROM clean_customers
    ) WHERE signup_date IS NULL OR signup_date <= as_of
), aged_events AS (
    SELECT *, (epoch_us(as_of) - epoch_us(event_time)) / 86400e6 AS days
    FROM members JOIN clean_activity_events USING (customer_id) WHERE event_time <= as_of
), usage AS (
    SELECT customer_id, as_of, floor(min(days))::BIGINT AS silent_days,
           count(DISTINCT session_id) FILTER (days <= 30) AS sessions_last_30d,
           count(DISTINCT event_time::DATE) FILTER (days <= 30) AS active_days,
           count(DISTINCT session_id) FILTER (days <= 84) AS sessions_84d,
           count(DISTINCT feature_name) FILTER (days <= 90) / 6 AS adoption,
           avg(events_in_session) FILTER (days <= 90) AS events
    FROM aged_events GROUP BY ALL
), trend AS (
    SELECT customer_id, as_of, sum(3.5 - week) / 42 AS slope
    FROM (SELECT DISTINCT customer_id, as_of, session_id, floor(days / 7) AS week FROM aged_events WHERE days < 56)
    GROUP BY ALL
), payments AS (
    SELECT customer_id, as_of, avg(days_late) AS delay, count(*) FILTER (status <> 'succeeded') AS failed,
           sum(amount) FILTER (status = 'succeeded' AND transaction_time >= as_of - INTERVAL 90 DAY) AS paid
    FROM members JOIN clean_transactions USING (customer_id)
    WHERE transaction_time BETWEEN as_of - INTERVAL 180 DAY AND as_of GROUP BY ALL
), support AS (
    SELECT customer_id, as_of, count(*) AS tickets, count(*) - count(*) FILTER (resolved_at <= as_of) AS unresolved
    FROM members JOIN clean_support_tickets USING (customer_id)
    WHERE opened_at BETWEEN as_of - INTERVAL 90 DAY AND as_of GROUP BY ALL
), measured AS (
    SELECT customer_id, as_of, signup_date, coalesce(silent_days, 999) AS recency_days,
           coalesce(COLUMNS(* EXCLUDE (customer_id, as_of, signup_date, silent_days)), 0)
    FROM (
        SELECT * FROM members
        LEFT JOIN usage USING (customer_id, as_of) LEFT JOIN trend USING (customer_id, as_of)
        LEFT JOIN payments USING (customer_id, as_of) LEFT JOIN support USING (customer_id, as_of)
    )
)
SELECT strftime(as_of, '%Y%m%d_%H%M%S') AS version, customer_id, as_of = TIMESTAMP '2026-01-15' AS is_latest,
       if(signup_date IS NULL, NULL, greatest((epoch_us(as_of) - epoch_us(signup_date)) // 86400000000, 1))
           AS tenure_days,
       recency_days, sessions_last_30d, slope AS activity_trend_slope, paid AS monetary_value_90d,
       unresolved AS open_tickets_90d,
       0.35 * sessions_last_30d + 0.2 * active_days + 30 * adoption + 0.5 * events + 2 * slope AS engagement_score,
       0.35 * least(recency_days, 60) / 60 + 0.2 * greatest(1 - adoption, 0) + 0.15 * least(failed, 3) / 3
           + 0.1 * least(delay, 20) / 20 + 0.1 * least(tickets, 4) / 4
           + if(slope < 0 AND recency_days > 14, 0.1, 0) AS churn_risk_heuristic,
       CASE WHEN sessions_last_30d >= quantile_cont(sessions_last_30d, 0.75) OVER (PARTITION BY as_of)
                 AND sessions_84d >= quantile_cont(sessions_84d, 0.75) OVER (PARTITION BY as_of)
                 AND adoption >= 0.6 THEN 'power_user'
            WHEN recency_days > 21 OR sessions_last_30d <= 1 THEN 'dormant_user'
            ELSE 'active_user' END AS customer_segment
FROM measured
