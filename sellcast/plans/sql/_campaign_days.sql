camp AS (
    SELECT campaign_code, trim(campaign_group) AS campaign_group,
           CASE WHEN regexp_full_match(trim(start_yyyymmdd), '[0-9]{8}')
                THEN CAST(try_strptime(trim(start_yyyymmdd), '%Y%m%d') AS DATE) END AS s,
           CASE WHEN regexp_full_match(trim(end_yyyymmdd), '[0-9]{8}')
                THEN CAST(try_strptime(trim(end_yyyymmdd), '%Y%m%d') AS DATE) END AS e
    FROM campaigns),
camp_days AS (
    SELECT campaign_code, campaign_group, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day
    FROM camp WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s),
camp_items AS (
    SELECT campaign_code, CAST(trim(material_code) AS BIGINT) AS product_number
    FROM campaign_products
    WHERE regexp_full_match(trim(material_code), '[0-9]+')
      AND try_cast(trim(material_code) AS BIGINT) IS NOT NULL),
campaign_days AS (
    SELECT DISTINCT d.campaign_group, i.product_number, d.day
    FROM camp_days d JOIN camp_items i USING (campaign_code))
