mat_codes AS (SELECT *, trim(material_code) AS code_t FROM products
              WHERE regexp_full_match(trim(material_code), '[0-9]+')
                AND try_cast(trim(material_code) AS BIGINT) IS NOT NULL),
mat_ranked AS (SELECT *, CAST(code_t AS BIGINT) AS product_number,
                      row_number() OVER (PARTITION BY CAST(code_t AS BIGINT)
                                         ORDER BY length(code_t) DESC, code_t ASC) AS rn
               FROM mat_codes),
materials AS (
    SELECT product_number,
           coalesce(nullif(upper(trim(description)), ''), 'NAO INFORMADO') AS description,
           coalesce(nullif(upper(trim(licensor)), ''), 'NAO INFORMADO') AS licensor,
           coalesce(nullif(upper(trim(brand)), ''), 'NAO INFORMADO') AS brand,
           coalesce(nullif(upper(trim(sub_brand)), ''), 'NAO INFORMADO') AS sub_brand,
           coalesce(nullif(upper(trim(family)), ''), 'NAO INFORMADO') AS family,
           coalesce(nullif(upper(trim(sub_family)), ''), 'NAO INFORMADO') AS sub_family,
           coalesce(nullif(upper(trim(flavor)), ''), 'NAO INFORMADO') AS flavor,
           coalesce(nullif(upper(trim(sugar)), ''), 'NAO INFORMADO') AS sugar,
           coalesce(nullif(upper(trim(lactose)), ''), 'NAO INFORMADO') AS lactose,
           coalesce(nullif(upper(trim(alcohol)), ''), 'NAO INFORMADO') AS alcohol,
           coalesce(nullif(upper(trim(theme)), ''), 'NAO INFORMADO') AS theme,
           coalesce(nullif(upper(trim(category)), ''), 'NAO INFORMADO') AS category,
           coalesce(nullif(upper(trim(packaging)), ''), 'NAO INFORMADO') AS packaging
    FROM mat_ranked WHERE rn = 1)
