WITH obs AS (SELECT CAST(substr(observed_at, 1, 10) AS DATE) AS obs_date, code, CAST(value AS DOUBLE) AS value
             FROM indicator_values),
dates AS (SELECT DISTINCT obs_date FROM obs WHERE value IS NOT NULL),
codes AS (SELECT DISTINCT code FROM indicator_values),
sums AS (SELECT obs_date, code, sum(value) AS value FROM obs GROUP BY ALL)
SELECT d.obs_date, c.code, s.value
FROM dates d CROSS JOIN codes c LEFT JOIN sums s ON s.obs_date = d.obs_date AND s.code = c.code
