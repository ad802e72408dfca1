WITH
-- use: window
-- use: store_dim
-- use: city_events
days AS (SELECT CAST(unnest(generate_series(win.s, win.e, INTERVAL 1 DAY)) AS DATE) AS day FROM win),
ev AS (SELECT DISTINCT municipality_code, event_date FROM city_events_clean)
SELECT d.store_code, days.day,
       CASE WHEN ev.event_date IS NULL THEN 0 ELSE 1 END AS holiday
FROM dim d CROSS JOIN days
LEFT JOIN ev ON ev.municipality_code = d.municipality_code AND ev.event_date = days.day
WHERE d.active
