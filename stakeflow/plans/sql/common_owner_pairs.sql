-- Brute force: every pair of stocks of every manager, counted.
WITH own AS (SELECT DISTINCT rdate, permno, mgrno FROM ({{held}})),
n AS (SELECT rdate, permno, count(*) AS owners FROM own GROUP BY rdate, permno),
pairs AS (
    SELECT a.rdate, a.permno AS permno_a, b.permno AS permno_b, count(*) AS n_shared
    FROM own a JOIN own b ON a.rdate = b.rdate AND a.mgrno = b.mgrno AND a.permno < b.permno
    GROUP BY a.rdate, a.permno, b.permno HAVING count(*) >= 20
)
SELECT p.rdate, p.permno_a, p.permno_b, p.n_shared, na.owners AS owners_a, nb.owners AS owners_b,
       p.n_shared / (na.owners + nb.owners - p.n_shared) AS jaccard
FROM pairs p JOIN n na ON na.rdate = p.rdate AND na.permno = p.permno_a
JOIN n nb ON nb.rdate = p.rdate AND nb.permno = p.permno_b
