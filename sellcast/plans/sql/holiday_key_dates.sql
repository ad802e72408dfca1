WITH
-- use: window
-- use: holidays
days AS (SELECT CAST(unnest(generate_series(win.s, win.e, INTERVAL 1 DAY)) AS DATE) AS day FROM win),
per_day AS (SELECT holiday_date AS day, max(CASE WHEN holiday_name IN ('PÁSCOA', 'NATAL') THEN 1 ELSE 0 END) AS k
            FROM holidays_clean GROUP BY holiday_date)
SELECT days.day, CASE WHEN p.day IS NULL THEN 0 ELSE 1 END AS national_holiday, coalesce(p.k, 0) AS key_date
FROM days LEFT JOIN per_day p ON p.day = days.day
