WITH h AS ({{held}}), cls AS ({{manager_classes_parse}})
SELECT h.permno, h.rdate, h.mgrno, h.shares_adj, c.tqi
FROM h LEFT JOIN cls c ON c.mgrno = h.mgrno AND c.year = year(h.rdate)
