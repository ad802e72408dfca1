WITH
-- use: holidays
done AS (SELECT 1)
SELECT * FROM holidays_clean
