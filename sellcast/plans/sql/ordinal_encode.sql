WITH
-- use: window
-- use: store_dim
cut AS (SELECT CAST(date_trunc('month', e) - INTERVAL 2 MONTH AS DATE) AS c FROM win),
fit AS (SELECT dim.* FROM dim, cut WHERE active AND opened_on < cut.c),
c_cluster AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
              FROM (SELECT DISTINCT cluster AS v FROM fit WHERE cluster IS NOT NULL)),
c_state AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
            FROM (SELECT DISTINCT state AS v FROM fit WHERE state IS NOT NULL)),
c_type AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT store_type AS v FROM fit WHERE store_type IS NOT NULL)),
c_model AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
            FROM (SELECT DISTINCT store_model AS v FROM fit WHERE store_model IS NOT NULL))
SELECT d.store_code, coalesce(a.code, -1) AS code_cluster, coalesce(b.code, -1) AS code_state,
       coalesce(c.code, -1) AS code_store_type, coalesce(m.code, -1) AS code_store_model
FROM dim d
LEFT JOIN c_cluster a ON a.v = d.cluster LEFT JOIN c_state b ON b.v = d.state
LEFT JOIN c_type c ON c.v = d.store_type LEFT JOIN c_model m ON m.v = d.store_model
