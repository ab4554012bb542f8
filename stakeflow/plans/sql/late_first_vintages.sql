WITH fv AS ({{first_vintages}})
SELECT a.mgrno, a.rdate, a.fdate,
       CAST((year(a.fdate) * 4 + quarter(a.fdate)) - (year(a.rdate) * 4 + quarter(a.rdate)) AS INTEGER) AS quarters_late,
       EXISTS (SELECT 1 FROM fv b WHERE b.mgrno = a.mgrno AND b.fdate = a.fdate AND b.rdate <> a.rdate) AS shared_vintage
FROM fv a WHERE a.fdate > a.rdate
