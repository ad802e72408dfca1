WITH
-- use: naive
done AS (SELECT 1)
SELECT model, sqrt(avg((actual - prediction) ^ 2)) AS rmse, count(*) AS rows FROM aligned GROUP BY model
