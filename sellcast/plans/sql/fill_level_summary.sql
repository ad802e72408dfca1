WITH
-- use: filled
done AS (SELECT 1)
SELECT date_trunc('month', sale_date)::DATE AS month, channel_group, fill_level,
       count(*) AS cells, sum(value) AS value_sum
FROM filled GROUP BY ALL
