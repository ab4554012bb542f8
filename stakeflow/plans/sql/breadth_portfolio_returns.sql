WITH s AS (
    SELECT m.rdate, m.dbreadth, r.me, r.ret FROM ({{ownership_metrics}}) m
    JOIN ({{next_returns}}) r ON r.permno = m.permno AND r.rdate = m.rdate WHERE m.dbreadth IS NOT NULL
),
d AS (
    SELECT a.*, CAST(floor(10.0 * (SELECT count(*) FROM s b WHERE b.rdate = a.rdate AND b.dbreadth < a.dbreadth)
                           / (SELECT count(*) FROM s c WHERE c.rdate = a.rdate)) + 1 AS INTEGER) AS decile
    FROM s a
)
SELECT rdate, decile, count(*) AS n_stocks, count(ret) AS n_returns, avg(dbreadth) AS mean_dbreadth,
       avg(ret) AS ew_return, sum(me * ret) / sum(me) FILTER (WHERE ret IS NOT NULL) AS vw_return
FROM d GROUP BY rdate, decile
