WITH
-- use: materials
done AS (SELECT 1)
SELECT * FROM materials
