win AS (SELECT min(sale_date) AS s, max(sale_date) AS e FROM sellout_lines)
