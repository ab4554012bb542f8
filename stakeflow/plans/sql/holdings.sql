-- Positions of first vintages, mapped to permnos, priced at the vintage, largest competing line kept.
WITH fq AS ({{filer_quarters}}),
sq AS ({{security_quarters}}),
pos AS (SELECT mgrno, fdate, cusip, shares FROM positions WHERE shares > 0 AND NOT isnan(shares)),
map AS (SELECT DISTINCT ncusip, permno FROM security_names WHERE ncusip IS NOT NULL),
joined AS (
    SELECT fq.rdate, fq.fdate, fq.first_report, fq.last_report, fq.mgrno, m.permno, fq.num_inst, p.shares,
           sq.cfacshr, sq.p, sq.tso, sq.me
    FROM fq
    JOIN pos p ON p.mgrno = fq.mgrno AND p.fdate = fq.fdate
    JOIN map m ON m.ncusip = p.cusip
    JOIN sq ON sq.permno = m.permno AND sq.qdate = fq.fdate
)
SELECT rdate, fdate, first_report, last_report, mgrno, permno, num_inst, max(shares) AS shares,
       cfacshr, p, tso, me, max(shares) * cfacshr AS shares_adj
FROM joined
GROUP BY rdate, fdate, first_report, last_report, mgrno, permno, num_inst, cfacshr, p, tso, me
