WITH
-- use: market
done AS (SELECT 1)
SELECT channel_group, code, shifted_month, value FROM market_shifted
