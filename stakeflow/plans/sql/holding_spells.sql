WITH h AS (SELECT mgrno, permno, rdate, shares_adj, year(rdate) * 4 + quarter(rdate) AS qi FROM ({{held}})),
starts AS (
    SELECT a.* FROM h a WHERE NOT EXISTS (
        SELECT 1 FROM h b WHERE b.mgrno = a.mgrno AND b.permno = a.permno AND b.qi = a.qi - 1)
),
spans AS (
    SELECT s.mgrno, s.permno, s.qi AS q0,
           (SELECT min(e.qi) FROM h e WHERE e.mgrno = s.mgrno AND e.permno = s.permno AND e.qi >= s.qi
              AND NOT EXISTS (SELECT 1 FROM h n WHERE n.mgrno = e.mgrno AND n.permno = e.permno AND n.qi = e.qi + 1)) AS q1
    FROM starts s
)
SELECT sp.mgrno, sp.permno, min(h.rdate) AS first_rdate, max(h.rdate) AS last_rdate,
       CAST(count(*) AS INTEGER) AS n_quarters, avg(h.shares_adj) AS mean_shares_adj
FROM spans sp JOIN h ON h.mgrno = sp.mgrno AND h.permno = sp.permno AND h.qi BETWEEN sp.q0 AND sp.q1
GROUP BY sp.mgrno, sp.permno, sp.q0
