-- Every pair of a trader now and a trader of the same stock in the quarter before is formed and classed.
WITH t AS (
    SELECT mgrno, permno, rdate, CAST(date_trunc('quarter', rdate) AS DATE) - 1 AS before,
           CASE WHEN trade > 0 THEN 1.0 ELSE 0.0 END AS d
    FROM ({{position_changes}}) WHERE trade <> 0
),
f AS (SELECT permno, rdate, before, count(*) AS n, avg(d) AS f FROM t GROUP BY permno, rdate, before),
k AS (
    SELECT a.permno, a.rdate, a.before, a.n, a.f, b.n AS n0, b.f AS f0
    FROM f a JOIN f b ON b.permno = a.permno AND b.rdate = a.before
),
q AS (
    SELECT rdate, count(*) AS n_stocks, avg(f) AS m, avg(f0) AS m0,
           CASE WHEN min(f) < max(f) AND min(f0) < max(f0) THEN stddev_pop(f) * stddev_pop(f0) END AS s
    FROM k GROUP BY rdate
),
p AS (
    SELECT k.rdate, sum((a.d - q.m) * (b.d - q.m0) / (k.n * k.n0)) AS every,
           sum(CASE WHEN a.mgrno = b.mgrno THEN (a.d - q.m) * (b.d - q.m0) / (k.n * k.n0) ELSE 0 END) AS own
    FROM k JOIN q ON q.rdate = k.rdate
    JOIN t a ON a.permno = k.permno AND a.rdate = k.rdate JOIN t b ON b.permno = k.permno AND b.rdate = k.before
    GROUP BY k.rdate
)
SELECT q.rdate, q.n_stocks, p.every / q.n_stocks / q.s AS persistence, p.own / q.n_stocks / q.s AS own_part,
       (p.every - p.own) / q.n_stocks / q.s AS others_part
FROM q JOIN p ON p.rdate = q.rdate
