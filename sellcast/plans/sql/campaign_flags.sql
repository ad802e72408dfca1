WITH
-- use: window
-- use: campaign_days
days AS (SELECT CAST(unnest(generate_series(win.s, win.e, INTERVAL 1 DAY)) AS DATE) AS day FROM win),
groups AS (SELECT DISTINCT trim(campaign_group) AS campaign_group FROM campaigns),
hit AS (SELECT DISTINCT campaign_group, day FROM campaign_days)
SELECT days.day, g.campaign_group, CASE WHEN h.day IS NULL THEN 0 ELSE 1 END AS flag
FROM days CROSS JOIN groups g
LEFT JOIN hit h ON h.campaign_group = g.campaign_group AND h.day = days.day
