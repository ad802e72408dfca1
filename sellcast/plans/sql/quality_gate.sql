WITH
-- use: naive
sel AS (SELECT sqrt(avg((actual - prediction) ^ 2)) AS r FROM aligned, win
        WHERE model = 'naive7' AND month = strftime(win.e, '%Y-%m'))
SELECT 'v1' AS version, strftime(win.e, '%Y-%m') AS month, coalesce(sel.r, 10000.0) AS rmse,
       coalesce(sel.r, 10000.0) < 10000.0 AS passed
FROM sel, win
