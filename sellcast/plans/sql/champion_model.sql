WITH
-- use: naive
done AS (SELECT 1)
SELECT month, model, rmse, smape FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY rmse, model) AS rn FROM monthly
    WHERE rmse IS NOT NULL) WHERE rn = 1
