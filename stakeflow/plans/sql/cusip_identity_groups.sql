-- Reachability by a recursive walk over shared codes.
WITH RECURSIVE e AS (SELECT DISTINCT permno, ncusip FROM security_names WHERE ncusip IS NOT NULL),
adj AS (SELECT DISTINCT a.permno AS src, b.permno AS dst FROM e a JOIN e b ON a.ncusip = b.ncusip),
reach(src, dst) AS (
    SELECT DISTINCT permno, permno FROM security_names
    UNION
    SELECT r.src, adj.dst FROM reach r JOIN adj ON adj.src = r.dst
),
g AS (SELECT src AS permno, min(dst) AS group_id, count(DISTINCT dst) AS group_size FROM reach GROUP BY src)
SELECT g.permno, g.group_id, g.group_size,
       (SELECT count(DISTINCT e.ncusip) FROM reach r JOIN e ON e.permno = r.dst WHERE r.src = g.permno) AS n_codes
FROM g
