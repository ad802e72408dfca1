WITH
-- use: window
-- use: materials
-- use: promotion_days
days AS (SELECT CAST(unnest(generate_series(win.s, win.e, INTERVAL 1 DAY)) AS DATE) AS day FROM win),
fams AS (SELECT DISTINCT coalesce(nullif(upper(trim(family)), ''), 'NAO INFORMADO') AS family FROM products),
hit AS (SELECT DISTINCT m.family, p.day FROM promotion_days p
        JOIN materials m ON m.product_number = p.product_code)
SELECT days.day, f.family, CASE WHEN h.day IS NULL THEN 0 ELSE 1 END AS flag
FROM days CROSS JOIN fams f
LEFT JOIN hit h ON h.family = f.family AND h.day = days.day
