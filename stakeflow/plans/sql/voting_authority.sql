-- Position lines as in holdings_summed; a line reports its authority if all three amounts are known.
WITH fq AS ({{filer_quarters}}), sq AS ({{security_quarters}}),
lines AS (
    SELECT m.permno, fq.rdate, p.shares, q.cfacshr, nullif(p.sole, 'nan'::DOUBLE) AS sole,
           nullif(p.shared, 'nan'::DOUBLE) AS shared, nullif(p.novote, 'nan'::DOUBLE) AS novote
    FROM (SELECT DISTINCT * FROM positions WHERE shares > 0 AND NOT isnan(shares)) p
    JOIN fq ON fq.mgrno = p.mgrno AND fq.fdate = p.fdate
    JOIN (SELECT DISTINCT ncusip, permno FROM security_names WHERE ncusip IS NOT NULL) m ON m.ncusip = p.cusip
    JOIN sq q ON q.permno = m.permno AND q.qdate = p.fdate
    WHERE q.cfacshr IS NOT NULL
), reporting AS (
    SELECT permno, rdate, sum(sole * cfacshr) AS sole, sum(shared * cfacshr) AS shared, sum(novote * cfacshr) AS novote
    FROM lines WHERE sole IS NOT NULL AND shared IS NOT NULL AND novote IS NOT NULL GROUP BY permno, rdate
), silent AS (
    SELECT permno, rdate, sum(shares * cfacshr) AS shares
    FROM lines WHERE sole IS NULL OR shared IS NULL OR novote IS NULL GROUP BY permno, rdate
)
SELECT k.permno, k.rdate, coalesce(r.sole, 0) AS sole_shares, coalesce(r.shared, 0) AS shared_shares,
       coalesce(r.novote, 0) AS novote_shares, coalesce(s.shares, 0) AS unreported_shares,
       CASE WHEN q.tso > 0 THEN (coalesce(r.sole, 0) + coalesce(r.shared, 0)) / q.tso END AS vote_ratio
FROM (SELECT DISTINCT permno, rdate FROM lines) k
LEFT JOIN reporting r USING (permno, rdate)
LEFT JOIN silent s USING (permno, rdate)
LEFT JOIN sq q ON q.permno = k.permno AND q.qdate = k.rdate
