WITH
-- use: promotion_days
done AS (SELECT 1)
SELECT promo_id, updated_at, description, start_yyyymmdd, end_yyyymmdd, promo_type, priority,
       trigger_type, accumulation_type, single_use FROM promo_head
