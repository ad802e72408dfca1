promo_head AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY promo_id ORDER BY updated_at DESC NULLS LAST,
            description DESC NULLS LAST, start_yyyymmdd DESC NULLS LAST, end_yyyymmdd DESC NULLS LAST,
            promo_type DESC NULLS LAST, priority DESC NULLS LAST, trigger_type DESC NULLS LAST,
            accumulation_type DESC NULLS LAST, single_use DESC NULLS LAST) AS rn FROM promotions) WHERE rn = 1),
promo_item AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY promo_id, product_code
            ORDER BY updated_at DESC NULLS LAST, apportion DESC NULLS LAST, discount_pct DESC NULLS LAST,
            quantity DESC NULLS LAST) AS rn
        FROM promotion_products WHERE promo_id IS NOT NULL AND product_code IS NOT NULL) WHERE rn = 1),
promo_iv AS (
    SELECT promo_id, description, promo_type, priority,
           CASE WHEN regexp_full_match(trim(start_yyyymmdd), '[0-9]{8}')
                THEN CAST(try_strptime(trim(start_yyyymmdd), '%Y%m%d') AS DATE) END AS s,
           CASE WHEN regexp_full_match(trim(end_yyyymmdd), '[0-9]{8}')
                THEN CAST(try_strptime(trim(end_yyyymmdd), '%Y%m%d') AS DATE) END AS e
    FROM promo_head),
promotion_days AS (
    SELECT h.promo_id, i.product_code, CAST(unnest(generate_series(h.s, h.e, INTERVAL 1 DAY)) AS DATE) AS day,
           h.description, h.promo_type, h.priority, i.quantity, i.apportion, i.discount_pct
    FROM promo_iv h JOIN promo_item i USING (promo_id)
    WHERE h.s IS NOT NULL AND h.e IS NOT NULL AND h.e >= h.s)
