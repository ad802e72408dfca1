-- use: window
-- use: daily
-- use: store_dim
active AS (SELECT store_code, store_type, subdistrict_code, district_code, municipality_code, state
           FROM dim WHERE active),
own AS (
    SELECT d.store_code, d.sale_date, d.channel_group, d.net_value AS own, a.store_type,
           a.subdistrict_code, a.district_code, a.municipality_code, a.state
    FROM daily d JOIN active a USING (store_code), win
    WHERE d.sale_date BETWEEN win.s AND win.e
      AND d.channel_group IN ('LOJA', 'VENDA DIRETA', 'E-COMMERCE')),
med AS (
    SELECT 'subdistrict' AS level, store_type, subdistrict_code AS area, channel_group, sale_date,
           median(own) AS m, count(*) AS n FROM own WHERE own IS NOT NULL AND subdistrict_code IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'district', store_type, district_code, channel_group, sale_date, median(own), count(*)
    FROM own WHERE own IS NOT NULL AND district_code IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'municipality', store_type, municipality_code, channel_group, sale_date, median(own), count(*)
    FROM own WHERE own IS NOT NULL AND municipality_code IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'state', store_type, state, channel_group, sale_date, median(own), count(*)
    FROM own WHERE own IS NOT NULL AND state IS NOT NULL GROUP BY ALL),
medf AS (SELECT level, store_type, area, channel_group, sale_date,
                CASE WHEN m < 0 THEN 0.0 ELSE m END AS m, n FROM med),
days AS (SELECT CAST(unnest(generate_series(win.s, win.e, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM win),
chans AS (SELECT unnest(['LOJA', 'VENDA DIRETA', 'E-COMMERCE']) AS channel_group),
grid AS (SELECT d.sale_date, a.*, c.channel_group FROM days d, active a, chans c),
filled AS (
    SELECT g.sale_date, g.store_code, g.channel_group,
           CASE WHEN o.store_code IS NOT NULL THEN o.own
                ELSE coalesce(m1.m, m2.m, m3.m, m4.m) END AS value,
           CASE WHEN o.store_code IS NOT NULL THEN 'own'
                WHEN m1.m IS NOT NULL THEN 'subdistrict' WHEN m2.m IS NOT NULL THEN 'district'
                WHEN m3.m IS NOT NULL THEN 'municipality' WHEN m4.m IS NOT NULL THEN 'state'
                ELSE 'none' END AS fill_level
    FROM grid g
    LEFT JOIN own o ON o.store_code = g.store_code AND o.sale_date = g.sale_date
                   AND o.channel_group = g.channel_group
    LEFT JOIN medf m1 ON m1.level = 'subdistrict' AND m1.store_type = g.store_type
                   AND m1.area = g.subdistrict_code AND m1.channel_group = g.channel_group
                   AND m1.sale_date = g.sale_date
    LEFT JOIN medf m2 ON m2.level = 'district' AND m2.store_type = g.store_type
                   AND m2.area = g.district_code AND m2.channel_group = g.channel_group
                   AND m2.sale_date = g.sale_date
    LEFT JOIN medf m3 ON m3.level = 'municipality' AND m3.store_type = g.store_type
                   AND m3.area = g.municipality_code AND m3.channel_group = g.channel_group
                   AND m3.sale_date = g.sale_date
    LEFT JOIN medf m4 ON m4.level = 'state' AND m4.store_type = g.store_type
                   AND m4.area = g.state AND m4.channel_group = g.channel_group
                   AND m4.sale_date = g.sale_date)
