WITH
-- use: naive
done AS (SELECT 1)
SELECT origin, store_code, h, day, actual, context_end FROM fold_rows
