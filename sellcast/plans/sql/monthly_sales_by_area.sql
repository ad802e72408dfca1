WITH
-- use: daily
-- use: store_dim
rows_ AS (SELECT date_trunc('month', d.sale_date)::DATE AS month, s.state, s.municipality_code,
                 d.store_code, d.net_value
          FROM daily d LEFT JOIN dim s USING (store_code))
SELECT month, 'store' AS level, state, municipality_code, store_code, sum(net_value) AS net_value
FROM rows_ GROUP BY month, state, municipality_code, store_code
UNION ALL
SELECT month, 'municipality', state, municipality_code, NULL, sum(net_value) FROM rows_
GROUP BY month, state, municipality_code
UNION ALL
SELECT month, 'state', state, NULL, NULL, sum(net_value) FROM rows_ GROUP BY month, state
UNION ALL
SELECT month, 'all', NULL, NULL, NULL, sum(net_value) FROM rows_ GROUP BY month
