-- Breadth change against the security's previous row with holders, found by a correlated max.
WITH c AS ({{breadth_components}}),
prev AS (
    SELECT a.*, (SELECT max(b.rdate) FROM c b WHERE b.permno = a.permno AND b.rdate < a.rdate) AS prev_rdate
    FROM c a
)
SELECT a.permno, a.rdate, a.numowners, a.io_total, a.io_ss / (a.io_total * a.io_total) AS ioc_hhi,
       CAST((a.numowners - a.newinst) - (b.numowners - b.oldinst) AS DOUBLE) / b.numinst AS dbreadth
FROM prev a LEFT JOIN c b ON b.permno = a.permno AND b.rdate = a.prev_rdate
