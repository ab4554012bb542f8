WITH h AS ({{held}}), sq AS ({{security_quarters}}),
typed AS (
    SELECT h.permno, h.rdate, h.shares_adj,
           (SELECT min(f.typecode) FROM filings f WHERE f.mgrno = h.mgrno AND f.rdate = h.rdate AND f.fdate = h.fdate)
             AS typecode
    FROM h
)
SELECT t.permno, t.rdate, t.typecode, count(*) AS n_holders, sum(t.shares_adj) AS shares,
       sum(t.shares_adj) / any_value(sq.tso) AS io
FROM typed t JOIN sq ON sq.permno = t.permno AND sq.qdate = t.rdate
WHERE sq.tso > 0
GROUP BY t.permno, t.rdate, t.typecode
