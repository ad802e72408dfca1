WITH
-- use: store_dim
done AS (SELECT 1)
SELECT * FROM dim
