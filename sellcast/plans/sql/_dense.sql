-- use: filled
target AS (SELECT store_code, sale_date AS day, value AS target FROM filled
           WHERE value IS NOT NULL AND channel_group = 'LOJA'),
tstores AS (SELECT DISTINCT store_code FROM target),
tdays AS (SELECT CAST(unnest(generate_series(win.s, win.e, INTERVAL 1 DAY)) AS DATE) AS day FROM win),
dense AS (SELECT s.store_code, d.day, coalesce(CAST(t.target AS DOUBLE), 0.0) AS target
          FROM tstores s CROSS JOIN tdays d
          LEFT JOIN target t ON t.store_code = s.store_code AND t.day = d.day)
