WITH c AS ({{breadth_components}})
SELECT a.permno, a.rdate, a.numowners, a.io_total, a.io_ss / (a.io_total * a.io_total) AS ioc_hhi,
       CAST((a.numowners - a.newinst) - (b.numowners - b.oldinst) AS DOUBLE) / b.numinst AS dbreadth
FROM c a LEFT JOIN c b
  ON b.permno = a.permno AND b.rdate = CAST(date_trunc('quarter', a.rdate) AS DATE) - 1
