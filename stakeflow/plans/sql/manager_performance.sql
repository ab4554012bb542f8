WITH s AS (SELECT * FROM ({{next_returns}}) WHERE me IS NOT NULL),
d AS (
    SELECT a.*, floor(10.0 * (SELECT count(*) FROM s b WHERE b.rdate = a.rdate AND b.me < a.me)
                      / (SELECT count(*) FROM s c WHERE c.rdate = a.rdate)) AS decile
    FROM s a
),
bench AS (SELECT rdate, decile, sum(me * ret) / sum(me) AS bench FROM d WHERE ret IS NOT NULL GROUP BY rdate, decile)
SELECT h.mgrno, h.rdate, count(*) AS n_stocks, sum(h.shares_adj * d.p * d.ret) / sum(h.shares_adj * d.p) AS port_return,
       sum(h.shares_adj * d.p * b.bench) / sum(h.shares_adj * d.p) AS bench_return
FROM ({{held}}) h JOIN d ON d.permno = h.permno AND d.rdate = h.rdate AND d.ret IS NOT NULL
JOIN bench b ON b.rdate = d.rdate AND b.decile = d.decile
GROUP BY h.mgrno, h.rdate
