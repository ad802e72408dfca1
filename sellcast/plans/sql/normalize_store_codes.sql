WITH known AS (SELECT DISTINCT trim(store_code) AS store_code FROM shops WHERE store_code IS NOT NULL)
SELECT store_code AS raw_code, regexp_replace(trim(store_code), '\.0$', '') AS normal,
       regexp_replace(trim(store_code), '\.0$', '') IN (SELECT store_code FROM known) AS known,
       count(*) AS lines
FROM sellout_lines GROUP BY store_code
