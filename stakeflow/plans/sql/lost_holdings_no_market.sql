WITH fq AS ({{filer_quarters}}), sq AS ({{security_quarters}}), h AS ({{holdings}}),
map AS (SELECT DISTINCT ncusip, permno FROM security_names WHERE ncusip IS NOT NULL),
rows AS (
    SELECT m.permno, fq.rdate, fq.fdate, fq.mgrno
    FROM fq JOIN positions p ON p.mgrno = fq.mgrno AND p.fdate = fq.fdate
    JOIN map m ON m.ncusip = p.cusip
    WHERE p.shares > 0 AND NOT isnan(p.shares)
), lost AS (
    SELECT * FROM rows r WHERE NOT EXISTS (SELECT 1 FROM sq WHERE sq.permno = r.permno AND sq.qdate = r.fdate)
)
SELECT rdate, count(DISTINCT (permno, mgrno)) AS n_lost,
       count(DISTINCT CASE WHEN fdate > rdate THEN (permno, mgrno) END) AS n_lost_late,
       (SELECT count(*) FROM h WHERE h.rdate = lost.rdate) AS n_kept
FROM lost GROUP BY rdate
