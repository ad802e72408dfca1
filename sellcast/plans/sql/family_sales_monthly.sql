WITH
-- use: daily
-- use: materials
prod AS (
    SELECT store_code, sale_date, channel_group, CAST(trim(product_code) AS BIGINT) AS product_number,
           sum(net_value) AS net_value, sum(quantity) AS quantity
    FROM keyed_lines
    WHERE regexp_full_match(trim(product_code), '[0-9]+') AND try_cast(trim(product_code) AS BIGINT) IS NOT NULL
    GROUP BY ALL)
SELECT date_trunc('month', p.sale_date)::DATE AS month, p.channel_group,
       coalesce(m.family, 'NAO INFORMADO') AS family, sum(p.net_value) AS net_value,
       CAST(sum(p.quantity) AS BIGINT) AS quantity
FROM prod p LEFT JOIN materials m USING (product_number) GROUP BY ALL
