WITH
-- use: promotion_days
done AS (SELECT 1)
SELECT promo_id, product_code, quantity, updated_at, apportion, discount_pct FROM promo_item
