WITH fv AS ({{first_vintages}})
SELECT rdate, count(*) AS n_filers, count(*) FILTER (WHERE fdate > rdate) AS n_late,
       count(*) FILTER (WHERE n_vintages > 1) AS n_restated
FROM fv GROUP BY rdate
