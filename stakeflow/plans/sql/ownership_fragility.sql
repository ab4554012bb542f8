WITH f AS ({{manager_flows}}),
h AS (
    SELECT h.mgrno, h.permno, h.rdate, h.shares_adj, sq.tso FROM ({{held}}) h
    JOIN ({{security_quarters}}) sq ON sq.permno = h.permno AND sq.qdate = h.rdate AND sq.tso > 0
),
x AS (
    SELECT h.permno, h.rdate, s.rdate AS s, sum(h.shares_adj * coalesce(f.flow, 0)) / max(h.tso) AS x
    FROM h JOIN (SELECT DISTINCT rdate FROM f) s ON datediff('quarter', s.rdate, h.rdate) BETWEEN 0 AND 7
    LEFT JOIN f ON f.mgrno = h.mgrno AND f.rdate = s.rdate
    GROUP BY h.permno, h.rdate, s.rdate
)
SELECT permno, rdate, count(*) AS n_quarters, var_samp(x) AS fragility FROM x GROUP BY permno, rdate
