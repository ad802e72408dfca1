WITH one AS (SELECT DISTINCT receipt_id, line_no, sale_date, loaded_at, net_value FROM sellout_lines),
banded AS (SELECT *, date_diff('day', sale_date, CAST(loaded_at AS DATE)) AS delay FROM one)
SELECT date_trunc('month', sale_date)::DATE AS month,
       CASE WHEN delay <= 1 THEN '0-1' WHEN delay <= 7 THEN '2-7' WHEN delay <= 30 THEN '8-30' ELSE '31+' END AS band,
       count(*) AS lines, sum(net_value) AS net_value
FROM banded GROUP BY ALL
