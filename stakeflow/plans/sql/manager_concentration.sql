WITH v AS (SELECT mgrno, rdate, shares_adj * p AS v FROM ({{held}}) WHERE p IS NOT NULL),
t AS (SELECT mgrno, rdate, sum(v) AS total FROM v GROUP BY mgrno, rdate)
SELECT v.mgrno, v.rdate, count(*) AS n_priced, sum((v.v / t.total) * (v.v / t.total)) AS hhi,
       max(v.v / t.total) AS max_weight
FROM v JOIN t ON t.mgrno = v.mgrno AND t.rdate = v.rdate
GROUP BY v.mgrno, v.rdate
