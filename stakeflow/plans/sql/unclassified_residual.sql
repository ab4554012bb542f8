WITH pr AS ({{panel_rows}}), h AS ({{held}}), cls AS ({{manager_classes_parse}}),
un AS (
    SELECT * FROM h WHERE NOT EXISTS (
        SELECT 1 FROM cls c WHERE c.mgrno = h.mgrno AND c.year = year(h.rdate) AND c.tqi IS NOT NULL)
)
SELECT pr.permno, pr.rdate, coalesce(pr.io_total, 0) / pr.tso AS ior,
       coalesce((SELECT sum(shares_adj) FROM un WHERE un.permno = pr.permno AND un.rdate = pr.rdate) / pr.tso, 0)
         AS io_unclassified,
       (SELECT count(*) FROM un WHERE un.permno = pr.permno AND un.rdate = pr.rdate) AS n_unclassified
FROM pr
