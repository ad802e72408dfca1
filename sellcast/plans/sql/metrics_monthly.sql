WITH
-- use: naive
done AS (SELECT 1)
SELECT model, month, rmse, smape, stores FROM monthly
