WITH
-- use: window
-- use: daily
inwin AS (SELECT d.* FROM daily d, win WHERE d.sale_date BETWEEN win.s AND win.e),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_code, channel_group ORDER BY sale_date DESC) AS rn
           FROM inwin)
SELECT store_code, channel_group, sale_date AS last_day, net_value, lines,
       CAST(date_diff('day', sale_date, win.e) AS INTEGER) AS days_silent
FROM ranked, win WHERE rn = 1
