WITH
-- use: promotion_days
done AS (SELECT 1)
SELECT * FROM promotion_days
