pts AS (SELECT *, trim(store_code) AS sc FROM shops
        WHERE store_code IS NOT NULL AND trim(store_code) <> ''),
ranked_pts AS (
    SELECT *, row_number() OVER (PARTITION BY sc ORDER BY opened_on DESC NULLS LAST, point_code DESC) AS rn,
           max(CASE WHEN upper(trim(status)) = 'ATIVA' THEN 1 ELSE 0 END) OVER (PARTITION BY sc) AS act,
           count(*) OVER (PARTITION BY sc) AS n_pts
    FROM pts),
dim AS (
    SELECT sc AS store_code, point_code, shop_name, store_type, store_model, cluster, regional,
           upper(trim(state)) AS state, upper(trim(city)) AS city,
           upper(trim(neighbourhood)) AS neighbourhood, municipality_code, district_code,
           subdistrict_code, latitude, longitude, opened_on, closed_on, act = 1 AS active,
           CAST(n_pts AS INTEGER) AS points
    FROM ranked_pts WHERE rn = 1)
