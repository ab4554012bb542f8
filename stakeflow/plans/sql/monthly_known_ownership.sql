WITH m AS ({{monthly_market_values}}), fq AS ({{filer_quarters}}),
newest AS (
    SELECT d.mdate, fq.mgrno, max(fq.rdate) AS rdate FROM (SELECT DISTINCT mdate FROM m) d
    JOIN fq ON fq.rdate <= d.mdate AND fq.fdate <= d.mdate GROUP BY d.mdate, fq.mgrno
),
k AS (
    SELECT h.permno, n.mdate, count(*) AS numowners, sum(h.shares_adj) AS io_total
    FROM newest n JOIN ({{held}}) h ON h.mgrno = n.mgrno AND h.rdate = n.rdate
    WHERE datediff('month', n.rdate, n.mdate) < 6 GROUP BY h.permno, n.mdate
)
SELECT m.permno, m.mthcaldt, m.mdate, k.numowners, k.io_total,
       CASE WHEN m.tso > 0 THEN coalesce(k.io_total, 0) / m.tso END AS ior
FROM m LEFT JOIN k ON k.permno = m.permno AND k.mdate = m.mdate
