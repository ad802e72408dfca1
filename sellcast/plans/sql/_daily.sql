chan AS (SELECT DISTINCT channel_id, upper(trim(channel_group)) AS channel_group
         FROM sales_channels
         WHERE channel_id IS NOT NULL AND upper(trim(channel_group)) IS NOT NULL),
known AS (SELECT DISTINCT trim(store_code) AS store_code FROM shops WHERE store_code IS NOT NULL),
clean_lines AS (
    SELECT DISTINCT receipt_id, line_no, regexp_replace(trim(store_code), '\.0$', '') AS store_code,
           sale_date, channel_id, product_code, quantity, gross_value, net_value, loaded_at
    FROM sellout_lines WHERE sale_date >= DATE '2019-01-01'),
keyed_lines AS (
    SELECT l.*, c.channel_group FROM clean_lines l JOIN chan c USING (channel_id)
    WHERE l.store_code IN (SELECT store_code FROM known)),
daily AS (
    SELECT store_code, sale_date, channel_group, sum(net_value) AS net_value,
           sum(gross_value) AS gross_value, count(*) AS lines
    FROM keyed_lines GROUP BY store_code, sale_date, channel_group)
