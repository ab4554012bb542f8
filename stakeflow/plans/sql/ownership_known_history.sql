WITH h AS (
    SELECT h.permno, h.rdate, h.fdate, h.shares_adj, sq.tso FROM ({{held}}) h
    JOIN ({{security_quarters}}) sq ON sq.permno = h.permno AND sq.qdate = h.rdate AND sq.tso > 0
),
v AS (SELECT DISTINCT permno, rdate, fdate FROM h)
SELECT v.permno, v.rdate, v.fdate AS known_from,
       (SELECT min(n.fdate) FROM v n WHERE n.permno = v.permno AND n.rdate = v.rdate AND n.fdate > v.fdate) AS known_to,
       count(*) AS numowners, sum(h.shares_adj) AS io_total, sum(h.shares_adj) / max(h.tso) AS ior
FROM v JOIN h ON h.permno = v.permno AND h.rdate = v.rdate AND h.fdate <= v.fdate
GROUP BY v.permno, v.rdate, v.fdate
