WITH
-- use: naive
done AS (SELECT 1)
SELECT day, prediction, actual, store_code, model, month FROM aligned
