WITH fq AS ({{filer_quarters}}), sq AS ({{security_quarters}}),
map AS (SELECT DISTINCT ncusip, permno FROM security_names WHERE ncusip IS NOT NULL),
rows AS (
    SELECT m.permno, fq.rdate, fq.mgrno, p.shares
    FROM fq JOIN positions p ON p.mgrno = fq.mgrno AND p.fdate = fq.fdate
    JOIN map m ON m.ncusip = p.cusip JOIN sq ON sq.permno = m.permno AND sq.qdate = fq.fdate
    WHERE p.shares > 0 AND NOT isnan(p.shares)
), d AS (SELECT DISTINCT * FROM rows)
SELECT permno, rdate, mgrno, count(*) AS n_values, max(shares) AS kept_shares, sum(shares) - max(shares) AS dropped_shares
FROM d GROUP BY permno, rdate, mgrno HAVING count(*) >= 2
