WITH
-- use: window
-- use: daily
-- use: store_dim
-- use: city_events
-- use: holidays
named AS (
    SELECT store_code, holiday_date AS day, holiday_name AS holiday
    FROM dim CROSS JOIN holidays_clean WHERE active
    UNION
    SELECT store_code, event_date, event_name
    FROM dim JOIN city_events_clean USING (municipality_code) WHERE active),
store_holidays AS (SELECT n.* FROM named n CROSS JOIN win WHERE day BETWEEN s AND e),
closed AS (SELECT DISTINCT store_code, day FROM store_holidays),
channel_groups AS (SELECT unnest(['LOJA', 'VENDA DIRETA', 'E-COMMERCE']) AS channel_group),
around AS (
    SELECT c.store_code, c.day, CAST(c.day + shift AS DATE) AS other
    FROM closed c CROSS JOIN (SELECT unnest([-14, -7, 7, 14]) AS shift) CROSS JOIN win
    WHERE c.day + shift BETWEEN s AND e
      AND NOT EXISTS (SELECT 1 FROM closed x WHERE x.store_code = c.store_code AND x.day = c.day + shift)),
baselines AS (
    SELECT a.store_code, a.day, g.channel_group, avg(coalesce(d.net_value, 0)) AS baseline
    FROM around a CROSS JOIN channel_groups g
    LEFT JOIN daily d ON d.store_code = a.store_code AND d.sale_date = a.other AND d.channel_group = g.channel_group
    GROUP BY ALL)
SELECT h.holiday, b.channel_group, count(*) AS store_days, sum(coalesce(d.net_value, 0)) AS sales,
       sum(b.baseline) AS baseline,
       CASE WHEN sum(b.baseline) > 0 THEN sum(coalesce(d.net_value, 0)) / sum(b.baseline) END AS ratio
FROM store_holidays h JOIN baselines b USING (store_code, day)
LEFT JOIN daily d ON d.store_code = h.store_code AND d.sale_date = h.day AND d.channel_group = b.channel_group
WHERE h.holiday <> ''
GROUP BY h.holiday, b.channel_group
