WITH k AS (
    SELECT mgrno, year, count(*) FILTER (WHERE tqi IN ('DED', 'QIX', 'TRA')) AS c
    FROM ({{manager_classes_parse}}) GROUP BY mgrno, year
),
x AS (
    SELECT h.permno, h.rdate, sum(h.shares_adj * (coalesce(k.c, 0) - 1)) AS excess
    FROM ({{held}}) h LEFT JOIN k ON k.mgrno = h.mgrno AND k.year = year(h.rdate) GROUP BY h.permno, h.rdate
)
SELECT p.rdate, count(*) AS n_stocks, count(*) FILTER (WHERE io_missing = 1) AS n_missing,
       count(*) FILTER (WHERE io_g1 = 1) AS n_g1, count(*) FILTER (WHERE x.excess > 0) AS n_types_over,
       count(*) FILTER (WHERE p IS NULL) AS n_null_price, avg(ior) AS mean_ior
FROM ({{ownership_panel}}) p LEFT JOIN x ON x.permno = p.permno AND x.rdate = p.rdate GROUP BY p.rdate
