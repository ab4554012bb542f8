WITH h AS ({{held}}), fq AS ({{filer_quarters}}),
pairs AS (
    SELECT a.mgrno, a.rdate, CAST(date_trunc('quarter', a.rdate) AS DATE) - 1 AS prev_rdate FROM fq a
    WHERE EXISTS (SELECT 1 FROM fq b WHERE b.mgrno = a.mgrno AND b.rdate = CAST(date_trunc('quarter', a.rdate) AS DATE) - 1)
),
stocks AS (
    SELECT pr.mgrno, pr.rdate, pr.prev_rdate, h.permno FROM pairs pr JOIN h ON h.mgrno = pr.mgrno AND h.rdate = pr.rdate
    UNION
    SELECT pr.mgrno, pr.rdate, pr.prev_rdate, h.permno FROM pairs pr JOIN h ON h.mgrno = pr.mgrno AND h.rdate = pr.prev_rdate
)
SELECT s.mgrno, s.permno, s.rdate, coalesce(b.shares_adj, 0) AS shares_prev, coalesce(a.shares_adj, 0) AS shares_now,
       coalesce(a.shares_adj, 0) - coalesce(b.shares_adj, 0) AS trade
FROM stocks s
LEFT JOIN h a ON a.mgrno = s.mgrno AND a.permno = s.permno AND a.rdate = s.rdate
LEFT JOIN h b ON b.mgrno = s.mgrno AND b.permno = s.permno AND b.rdate = s.prev_rdate
