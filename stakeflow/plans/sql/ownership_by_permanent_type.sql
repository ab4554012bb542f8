WITH pr AS ({{panel_rows}}), t AS (
    SELECT h.permno, h.rdate, c.p_tqi, h.shares_adj
    FROM ({{held}}) h JOIN ({{manager_classes_parse}}) c ON c.mgrno = h.mgrno AND c.year = year(h.rdate)
)
SELECT pr.permno, pr.rdate,
       coalesce((SELECT sum(shares_adj) FROM t WHERE t.permno = pr.permno AND t.rdate = pr.rdate AND p_tqi = 'DED') / pr.tso, 0) AS io_ded_p,
       coalesce((SELECT sum(shares_adj) FROM t WHERE t.permno = pr.permno AND t.rdate = pr.rdate AND p_tqi = 'QIX') / pr.tso, 0) AS io_qix_p,
       coalesce((SELECT sum(shares_adj) FROM t WHERE t.permno = pr.permno AND t.rdate = pr.rdate AND p_tqi = 'TRA') / pr.tso, 0) AS io_tra_p
FROM pr
