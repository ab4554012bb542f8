WITH v AS (SELECT *, shares_adj * p AS v FROM ({{held}}) WHERE p IS NOT NULL),
t AS (SELECT mgrno, rdate, sum(v) AS total FROM v GROUP BY mgrno, rdate HAVING sum(v) > 0),
w AS (SELECT v.*, v.v / t.total AS w FROM v JOIN t ON t.mgrno = v.mgrno AND t.rdate = v.rdate),
pairs AS (
    SELECT a.mgrno, a.rdate, b.mgrno AS prev_mgrno, sum(least(a.w, b.w)) AS overlap, count(*) AS n_shared
    FROM w a JOIN w b ON b.permno = a.permno AND b.rdate = CAST(date_trunc('quarter', a.rdate) AS DATE) - 1
    WHERE a.first_report = 1 AND b.last_report = 1 GROUP BY a.mgrno, a.rdate, b.mgrno
)
SELECT * FROM pairs WHERE overlap > 0
QUALIFY row_number() OVER (PARTITION BY mgrno, rdate ORDER BY round(overlap, 12) DESC, prev_mgrno) = 1
