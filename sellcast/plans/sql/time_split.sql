WITH
-- use: dense
cut AS (SELECT CAST(date_trunc('month', e) - INTERVAL 2 MONTH AS DATE) AS c FROM win)
SELECT store_code, day, 'train' AS part, target FROM dense, cut WHERE day < cut.c
UNION ALL
SELECT store_code, day, 'context', target FROM dense, cut WHERE day < cut.c AND day >= cut.c - 90
UNION ALL
SELECT store_code, day, 'future', CAST(NULL AS DOUBLE) FROM dense, cut WHERE day >= cut.c
