WITH
-- use: daily
-- use: store_dim
done AS (SELECT 1)
SELECT d.store_code, d.sale_date, d.channel_group, d.net_value, s.store_type, s.state
FROM daily d JOIN dim s USING (store_code) WHERE s.active
