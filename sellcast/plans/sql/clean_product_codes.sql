SELECT raw_code,
       CASE WHEN raw_code IS NULL OR trim(raw_code) = '' THEN 'blank'
            WHEN regexp_full_match(trim(raw_code), '[0-9]{1,18}') THEN 'ok' ELSE 'invalid' END AS status,
       CASE WHEN regexp_full_match(trim(raw_code), '[0-9]{1,18}') THEN CAST(trim(raw_code) AS BIGINT) END
           AS product_number
FROM (SELECT DISTINCT product_code AS raw_code FROM sellout_lines)
