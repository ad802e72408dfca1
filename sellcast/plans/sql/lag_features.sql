WITH
-- use: dense
done AS (SELECT 1)
SELECT store_code, day, target,
       lag(target, 1) OVER w AS lag_1, lag(target, 2) OVER w AS lag_2, lag(target, 3) OVER w AS lag_3,
       lag(target, 4) OVER w AS lag_4, lag(target, 5) OVER w AS lag_5
FROM dense WINDOW w AS (PARTITION BY store_code ORDER BY day)
