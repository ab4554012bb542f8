WITH fv AS ({{first_vintages}}),
nx AS (
    SELECT a.mgrno, a.rdate AS last_rdate,
           (SELECT min(b.rdate) FROM fv b WHERE b.mgrno = a.mgrno AND b.rdate > a.rdate) AS next_rdate
    FROM fv a
)
SELECT mgrno, last_rdate, next_rdate,
       CAST((year(next_rdate) * 4 + quarter(next_rdate)) - (year(last_rdate) * 4 + quarter(last_rdate)) - 1 AS INTEGER)
         AS missing_quarters
FROM nx
WHERE next_rdate IS NOT NULL
  AND (year(next_rdate) * 4 + quarter(next_rdate)) - (year(last_rdate) * 4 + quarter(last_rdate)) > 1
