WITH
-- use: daily
done AS (SELECT 1)
SELECT store_code, sale_date, channel_group,
       CAST(trim(product_code) AS BIGINT) AS product_number,
       sum(net_value) AS net_value, CAST(sum(quantity) AS BIGINT) AS quantity
FROM keyed_lines
WHERE regexp_full_match(trim(product_code), '[0-9]+') AND try_cast(trim(product_code) AS BIGINT) IS NOT NULL
GROUP BY ALL
