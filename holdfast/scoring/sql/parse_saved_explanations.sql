-- Strings in single quotes are first rewritten as JSON strings.
WITH requoted AS (
    SELECT id, customer_id, batch_id, try_cast(array_to_string([
        if(token LIKE '''%''',
           '"' || replace(replace(replace(token[2:-2], '\''', ''''), '\"', '"'), '"', '\"') || '"', token)
        FOR token IN regexp_extract_all(explanation_json, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+|.')
    ], '') AS JSON) AS document
    FROM prediction_logs
), factors AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS factor_rank
    FROM (SELECT *, json_extract(document, '$[*]') AS items FROM requoted WHERE json_type(document) = 'ARRAY')
    WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN items])
)
SELECT id, factor_rank, customer_id, batch_id, item ->> 'feature' AS feature,
       nullif(try_cast((item -> 'impact')::VARCHAR AS DOUBLE), 'nan') AS impact, item ->> 'message' AS message
FROM factors
