WITH p AS (SELECT * FROM ({{ownership_panel}}) WHERE me IS NOT NULL),
r AS (
    SELECT a.*,
           CAST(floor(10.0 * (SELECT count(*) FROM p b WHERE b.rdate = a.rdate AND b.me < a.me)
                      / (SELECT count(*) FROM p c WHERE c.rdate = a.rdate)) + 1 AS INTEGER) AS decile
    FROM p a
)
SELECT rdate, decile, count(*) AS n_stocks, avg(ior) AS mean_ior,
       sum(coalesce(io_total, 0)) / sum(tso) AS vw_ior, avg(coalesce(numowners, 0)) AS mean_owners
FROM r GROUP BY rdate, decile
