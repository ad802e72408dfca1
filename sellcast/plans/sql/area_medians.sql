WITH
-- use: filled
done AS (SELECT 1)
SELECT level, store_type, area, channel_group, sale_date, m AS median_value, n AS stores FROM medf
