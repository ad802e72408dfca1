WITH
-- use: dense
cut AS (SELECT CAST(date_trunc('month', e) - INTERVAL 2 MONTH AS DATE) AS c FROM win),
per AS (SELECT store_code, min(target) AS lo, max(target) AS hi FROM dense, cut WHERE day < cut.c GROUP BY store_code),
glob_ AS (SELECT min(target) AS g_lo, max(target) AS g_hi FROM dense, cut WHERE day < cut.c),
j AS (SELECT d.store_code, d.day, d.target, coalesce(p.lo, g.g_lo) AS lo, coalesce(p.hi, g.g_hi) AS hi,
             p.lo IS NULL AS unseen
      FROM dense d LEFT JOIN per p USING (store_code) CROSS JOIN glob_ g)
SELECT store_code, day, target, CASE WHEN hi = lo THEN 0.0 ELSE (target - lo) / (hi - lo) END AS scaled,
       lo, hi, unseen FROM j
