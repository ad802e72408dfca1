WITH
-- use: dense
origins AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', e) - INTERVAL 11 MONTH, date_trunc('month', e), INTERVAL 1 MONTH)) AS DATE) AS origin
    FROM win),
forecasts AS (
    SELECT o.origin, a.store_code, a.day, p.target AS prediction, a.target AS actual
    FROM origins o JOIN dense a ON a.day BETWEEN o.origin AND o.origin + 34
    JOIN dense p ON p.store_code = a.store_code
     AND p.day = CAST(a.day - 7 * CAST(ceil((date_diff('day', o.origin, a.day) + 1) / 7.0) AS INTEGER) AS DATE)
    WHERE a.target IS NOT NULL AND p.target IS NOT NULL),
bounds AS (
    SELECT o.origin, f.store_code, count(*) AS errors, quantile_cont(f.actual - f.prediction, 0.1) AS lo,
           quantile_cont(f.actual - f.prediction, 0.9) AS hi
    FROM origins o JOIN forecasts f ON f.origin < o.origin AND f.day < o.origin
    GROUP BY ALL)
SELECT strftime(f.origin, '%Y-%m') AS month, f.store_code, f.day, f.prediction, f.actual,
       coalesce(b.errors, 0) AS errors, f.prediction + b.lo AS low, f.prediction + b.hi AS high
FROM forecasts f LEFT JOIN bounds b USING (origin, store_code)
