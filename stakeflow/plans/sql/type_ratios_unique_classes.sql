WITH pr AS ({{panel_rows}}), h AS ({{held}}), cls AS ({{manager_classes_parse}})
SELECT pr.permno, pr.rdate, coalesce(pr.io_total, 0) / pr.tso AS ior,
       coalesce((SELECT sum(h.shares_adj) FROM h WHERE h.permno = pr.permno AND h.rdate = pr.rdate AND EXISTS (
           SELECT 1 FROM cls c WHERE c.mgrno = h.mgrno AND c.year = year(h.rdate) AND c.tqi = 'DED')) / pr.tso, 0) AS io_ded,
       coalesce((SELECT sum(h.shares_adj) FROM h WHERE h.permno = pr.permno AND h.rdate = pr.rdate AND EXISTS (
           SELECT 1 FROM cls c WHERE c.mgrno = h.mgrno AND c.year = year(h.rdate) AND c.tqi = 'QIX')) / pr.tso, 0) AS io_qix,
       coalesce((SELECT sum(h.shares_adj) FROM h WHERE h.permno = pr.permno AND h.rdate = pr.rdate AND EXISTS (
           SELECT 1 FROM cls c WHERE c.mgrno = h.mgrno AND c.year = year(h.rdate) AND c.tqi = 'TRA')) / pr.tso, 0) AS io_tra
FROM pr
