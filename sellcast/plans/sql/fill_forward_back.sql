WITH obs AS (SELECT code, CAST(substr(observed_at, 1, 10) AS DATE) AS day, CAST(value AS DOUBLE) AS value
             FROM indicator_values),
per_day AS (SELECT code, day, first(value ORDER BY value NULLS LAST) AS value FROM obs GROUP BY ALL),
bounds AS (SELECT code, min(day) AS a, max(day) AS b FROM per_day GROUP BY code),
days AS (SELECT code, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
j AS (SELECT d.code, d.day, p.value FROM days d LEFT JOIN per_day p USING (code, day))
SELECT code, day,
       coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY code ORDER BY day
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(value IGNORE NULLS) OVER (PARTITION BY code ORDER BY day
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value
FROM j
