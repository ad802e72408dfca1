WITH
-- use: daily
done AS (SELECT 1)
SELECT channel_group, count(*) AS rows, min(sale_date) AS first_day, max(sale_date) AS last_day,
       count(DISTINCT store_code) AS stores, sum(net_value) AS net_total
FROM daily GROUP BY channel_group
