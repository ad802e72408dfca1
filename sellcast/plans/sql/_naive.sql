-- use: dense
origins AS (SELECT CAST(unnest(generate_series(date_trunc('month', e) - INTERVAL 2 MONTH,
                                               date_trunc('month', e), INTERVAL 1 MONTH)) AS DATE) AS origin
            FROM win),
hs AS (SELECT CAST(unnest(range(1, 36)) AS INTEGER) AS h),
folds AS (SELECT o.origin, s.store_code, hs.h, CAST(o.origin + hs.h - 1 AS DATE) AS day
          FROM origins o CROSS JOIN hs CROSS JOIN tstores s),
fold_rows AS (
    SELECT f.origin, f.store_code, f.h, f.day,
           CASE WHEN f.day <= win.e THEN d.target END AS actual, CAST(f.origin - 1 AS DATE) AS context_end
    FROM folds f CROSS JOIN win LEFT JOIN dense d ON d.store_code = f.store_code AND d.day = f.day),
naive AS (
    SELECT f.day, d7.target AS prediction, f.actual, f.store_code, 'naive7' AS model,
           strftime(f.origin, '%Y-%m') AS month
    FROM fold_rows f LEFT JOIN dense d7 ON d7.store_code = f.store_code
         AND d7.day = CAST(f.day - CAST(ceil(f.h / 7.0) * 7 AS INTEGER) AS DATE)
    UNION ALL
    SELECT f.day, d28.target, f.actual, f.store_code, 'naive28', strftime(f.origin, '%Y-%m')
    FROM fold_rows f LEFT JOIN dense d28 ON d28.store_code = f.store_code
         AND d28.day = CAST(f.day - CAST(ceil(f.h / 28.0) * 28 AS INTEGER) AS DATE)),
aligned AS (SELECT * FROM naive WHERE prediction IS NOT NULL AND actual IS NOT NULL),
per_store AS (
    SELECT model, month, store_code, sqrt(avg((actual - prediction) ^ 2)) AS rmse,
           avg(CASE WHEN abs(actual) + abs(prediction) = 0 THEN 0.0
                    ELSE 200.0 * abs(actual - prediction) / (abs(actual) + abs(prediction)) END) AS smape,
           count(*) AS days
    FROM aligned GROUP BY ALL),
monthly AS (SELECT model, month, avg(rmse) AS rmse, avg(smape) AS smape, count(*) AS stores
            FROM per_store GROUP BY ALL)
