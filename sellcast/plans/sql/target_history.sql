WITH
-- use: filled
done AS (SELECT 1)
SELECT channel_group, store_code, sale_date AS day, value AS target FROM filled WHERE value IS NOT NULL
