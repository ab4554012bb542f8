WITH c AS (
    SELECT c.*, sq.p FROM ({{position_changes}}) c
    LEFT JOIN ({{security_quarters}}) sq ON sq.permno = c.permno AND sq.qdate = c.rdate
),
f AS (
    SELECT mgrno, rdate, sum(trade * p) / NULLIF(sum(shares_prev * p), 0) AS flow
    FROM c WHERE p IS NOT NULL GROUP BY mgrno, rdate
)
SELECT c.permno, c.rdate, count(*) AS n_managers, sum(shares_prev) AS held_before,
       sum(shares_prev * flow) AS expected_trade, sum(trade) AS actual_trade,
       sum(shares_prev * flow) / sum(shares_prev) AS pressure
FROM c JOIN f ON f.mgrno = c.mgrno AND f.rdate = c.rdate
WHERE shares_prev > 0 AND flow IS NOT NULL GROUP BY c.permno, c.rdate
