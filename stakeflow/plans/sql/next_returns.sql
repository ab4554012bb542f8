-- Price change of each stock up to the next calendar quarter end.
WITH sq AS ({{security_quarters}})
SELECT a.permno, a.qdate AS rdate, a.p, a.tso, a.me, CASE WHEN a.p > 0 THEN b.p / a.p - 1 END AS ret
FROM sq a LEFT JOIN sq b ON b.permno = a.permno AND b.qdate = CAST(last_day(a.qdate + INTERVAL 3 MONTH) AS DATE)
WHERE a.tso > 0
