WITH
-- use: naive
done AS (SELECT 1)
SELECT model, month, CAST(rank AS INTEGER) AS rank, store_code, smape, rmse, days FROM (
    SELECT *, row_number() OVER (PARTITION BY model, month ORDER BY round(smape, 9) DESC NULLS LAST,
                                 round(rmse, 9) DESC NULLS LAST, store_code ASC) AS rank
    FROM per_store) WHERE rank <= 10
