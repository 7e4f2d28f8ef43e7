-- uses: filled_measures
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS filled_count,
       fill_value, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (filled < lower_fence - 1e-9) AS below_count,
       count(*) FILTER (filled > upper_fence + 1e-9) AS above_count
FROM filled_measures
JOIN (
    SELECT table_name, median(value) AS fill_value,
           quantile_cont(filled, 0.25) AS q1, quantile_cont(filled, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM filled_measures GROUP BY table_name
) USING (table_name)
GROUP BY ALL
