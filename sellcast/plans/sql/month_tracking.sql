WITH
-- use: window
-- use: daily
-- use: store_dim
span AS (SELECT CAST(date_trunc('month', e) AS DATE) AS first, last_day(e) AS last, e FROM win),
days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
sales AS (SELECT store_code, sale_date AS day, net_value FROM daily WHERE channel_group = 'LOJA'),
cells AS (
    SELECT m.store_code, d.day, coalesce(s.net_value, 0) AS sale, coalesce(p.net_value, 0) AS plan
    FROM dim m CROSS JOIN days d CROSS JOIN span
    LEFT JOIN sales s ON s.store_code = m.store_code AND s.day = d.day
    LEFT JOIN sales p ON p.store_code = m.store_code AND p.day < span.first AND p.day >= span.first - 7
                     AND dayofweek(p.day) = dayofweek(d.day)
    WHERE m.active),
sums AS (
    SELECT a.store_code, a.day, sum(b.sale) FILTER (b.day <= a.day) AS sold, sum(b.plan) FILTER (b.day <= a.day) AS planned,
           coalesce(sum(b.plan) FILTER (b.day > a.day), 0) AS to_come
    FROM cells a JOIN cells b USING (store_code)
    GROUP BY a.store_code, a.day)
SELECT store_code, day, sold, planned, sold + to_come AS outlook, round(sold, 2) < round(planned, 2) AS behind
FROM sums CROSS JOIN span WHERE day <= e
