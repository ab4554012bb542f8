WITH p AS (SELECT * FROM ({{ownership_panel}}) WHERE numowners IS NOT NULL),
r AS (
    SELECT a.rdate, a.permno, a.numowners, a.ior,
           (SELECT count(*) FROM p b WHERE b.rdate = a.rdate AND (b.numowners > a.numowners
              OR (b.numowners = a.numowners AND b.io_total > a.io_total)
              OR (b.numowners = a.numowners AND b.io_total = a.io_total AND b.permno < a.permno))) + 1 AS rank
    FROM p a
)
SELECT rdate, CAST(rank AS INTEGER) AS rank, permno, numowners, ior FROM r WHERE rank <= 50
