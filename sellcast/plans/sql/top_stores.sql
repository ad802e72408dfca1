WITH
-- use: daily
totals AS (SELECT store_code, sum(net_value) AS net_total FROM daily GROUP BY store_code)
SELECT CAST(rank AS INTEGER) AS rank, store_code, net_total FROM (
    SELECT row_number() OVER (ORDER BY net_total DESC NULLS LAST, store_code ASC) AS rank, store_code, net_total
    FROM totals) WHERE rank <= 10
