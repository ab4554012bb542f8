WITH p AS ({{ownership_panel}})
SELECT a.permno, a.rdate, a.ior, b.ior AS prev_ior, a.ior - b.ior AS d_ior,
       CASE WHEN b.permno IS NOT NULL THEN coalesce(a.numowners, 0) - coalesce(b.numowners, 0) END AS d_numowners
FROM p a LEFT JOIN p b ON b.permno = a.permno AND b.rdate = CAST(date_trunc('quarter', a.rdate) AS DATE) - 1
