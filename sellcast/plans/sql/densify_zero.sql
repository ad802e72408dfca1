WITH
-- use: dense
done AS (SELECT 1)
SELECT store_code, day, target FROM dense
