SELECT permno, rdate, coalesce(top_sum / tso, 0) AS top5,
       CASE WHEN io_total IS NOT NULL THEN coalesce(top_sum, 0) / io_total END AS top5_of_io
FROM ({{panel_top5}})
