-- Growth of each manager's portfolio at constant prices.
SELECT * FROM (
    SELECT c.mgrno, c.rdate, sum(c.trade * sq.p) / NULLIF(sum(c.shares_prev * sq.p), 0) AS flow
    FROM ({{position_changes}}) c JOIN ({{security_quarters}}) sq ON sq.permno = c.permno AND sq.qdate = c.rdate
    WHERE sq.p IS NOT NULL GROUP BY c.mgrno, c.rdate
) WHERE flow IS NOT NULL
