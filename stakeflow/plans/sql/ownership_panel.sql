-- The panel: security quarters with tso > 0, metrics if held, ratios and classification-weighted type ratios.
WITH sq AS ({{security_quarters}}),
m AS ({{ownership_metrics}}),
h AS ({{holdings}}),
cls AS ({{manager_classes_parse}}),
typed AS (
    SELECT h.permno, h.rdate, c.tqi, h.shares_adj
    FROM h JOIN cls c ON c.mgrno = h.mgrno AND c.year = year(h.rdate)
    WHERE h.shares_adj > 0
),
ts AS (
    SELECT permno, rdate,
           sum(CASE WHEN tqi = 'DED' THEN shares_adj END) AS s_ded,
           sum(CASE WHEN tqi = 'QIX' THEN shares_adj END) AS s_qix,
           sum(CASE WHEN tqi = 'TRA' THEN shares_adj END) AS s_tra
    FROM typed GROUP BY permno, rdate
)
SELECT sq.permno, sq.qdate AS rdate, m.numowners, m.io_total, m.ioc_hhi, m.dbreadth,
       sq.cfacshr, sq.p, sq.tso, sq.me,
       CAST(CASE WHEN m.io_total IS NULL THEN 1 ELSE 0 END AS INTEGER) AS io_missing,
       coalesce(m.io_total, 0) / sq.tso AS ior,
       CAST(CASE WHEN coalesce(m.io_total, 0) / sq.tso > 1 THEN 1 ELSE 0 END AS INTEGER) AS io_g1,
       coalesce(ts.s_ded / sq.tso, 0) AS io_ded,
       coalesce(ts.s_qix / sq.tso, 0) AS io_qix,
       coalesce(ts.s_tra / sq.tso, 0) AS io_tra
FROM sq
LEFT JOIN m ON m.permno = sq.permno AND m.rdate = sq.qdate
LEFT JOIN ts ON ts.permno = sq.permno AND ts.rdate = sq.qdate
WHERE sq.tso > 0
