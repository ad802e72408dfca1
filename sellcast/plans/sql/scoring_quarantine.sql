WITH
-- use: window
known AS (SELECT DISTINCT trim(store_code) AS store_code FROM shops WHERE store_code IS NOT NULL),
chan AS (SELECT DISTINCT channel_id FROM sales_channels
         WHERE channel_id IS NOT NULL AND upper(trim(channel_group)) IS NOT NULL),
lines AS (SELECT l.* FROM sellout_lines l, win
          WHERE l.sale_date BETWEEN CAST(win.e + 1 - 90 AS DATE) AND win.e)
SELECT DISTINCT receipt_id, line_no,
       CASE WHEN regexp_replace(trim(store_code), '\.0$', '') NOT IN (SELECT store_code FROM known)
                 OR store_code IS NULL THEN 'unknown_store'
            WHEN channel_id NOT IN (SELECT channel_id FROM chan) THEN 'unknown_channel'
            WHEN product_code IS NULL OR NOT regexp_full_match(trim(product_code), '[0-9]+') THEN 'bad_product'
            WHEN net_value IS NULL THEN 'null_value' END AS reason
FROM lines
WHERE regexp_replace(trim(store_code), '\.0$', '') NOT IN (SELECT store_code FROM known)
   OR channel_id NOT IN (SELECT channel_id FROM chan)
   OR product_code IS NULL OR NOT regexp_full_match(trim(product_code), '[0-9]+')
   OR net_value IS NULL
