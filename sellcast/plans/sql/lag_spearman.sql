WITH
-- use: daily
-- use: market
sales_m AS (SELECT channel_group, date_trunc('month', sale_date)::DATE AS month, sum(net_value) AS y
            FROM daily GROUP BY ALL),
ind_m AS (SELECT code, month, sum(value) AS x FROM ind_months GROUP BY ALL),
lags AS (SELECT CAST(unnest(range(0, 7)) AS INTEGER) AS lag_months),
pairs AS (SELECT s.channel_group, i.code, l.lag_months, i.x, s.y
          FROM ind_m i CROSS JOIN lags l
          JOIN sales_m s ON s.month = CAST(i.month + to_months(l.lag_months) AS DATE)
          WHERE s.y IS NOT NULL),
ranked AS (SELECT channel_group, code, lag_months,
                  rank() OVER (PARTITION BY channel_group, code, lag_months ORDER BY x)
                    + (count(*) OVER (PARTITION BY channel_group, code, lag_months, x) - 1) / 2.0 AS rx,
                  rank() OVER (PARTITION BY channel_group, code, lag_months ORDER BY y)
                    + (count(*) OVER (PARTITION BY channel_group, code, lag_months, y) - 1) / 2.0 AS ry
           FROM pairs),
stats AS (SELECT channel_group, code, lag_months, count(*) AS pairs,
                 CASE WHEN count(*) >= 3 AND stddev_pop(rx) > 0 AND stddev_pop(ry) > 0
                      THEN corr(rx, ry) END AS rho
          FROM ranked GROUP BY ALL)
SELECT channel_group, code, lag_months, pairs, rho,
       (row_number() OVER (PARTITION BY channel_group, code ORDER BY round(abs(rho), 9) DESC NULLS LAST, lag_months) = 1)
         AND rho IS NOT NULL AS best
FROM stats
