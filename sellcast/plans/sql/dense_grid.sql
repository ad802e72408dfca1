WITH
-- use: filled
done AS (SELECT 1)
SELECT sale_date, store_code, channel_group FROM grid
