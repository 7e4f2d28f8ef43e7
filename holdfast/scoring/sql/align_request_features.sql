-- uses: checked_requests
SELECT request_id, feature,
       if(kind = 'numeric', if(usable, number, coalesce(default_number, 0)), NULL) AS number_value,
       if(kind = 'numeric', NULL, coalesce(text, default_text)) AS text_value, NOT usable AS defaulted
FROM (
    SELECT *, payload ->> feature AS text,
           try_cast(regexp_extract(text, '^\s*([-+.0-9eE]+)\s*$', 1) AS DOUBLE) AS number,
           if(kind = 'numeric', coalesce(isfinite(number), false), text IS NOT NULL) AS usable
    FROM checked_requests JOIN model_features USING (model_source)
    WHERE outcome = 'inline' AND kind IN ('numeric', 'categorical')
)
