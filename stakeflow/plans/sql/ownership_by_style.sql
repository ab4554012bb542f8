WITH pr AS ({{panel_rows}}), t AS (
    SELECT h.permno, h.rdate, c.isc, h.shares_adj
    FROM ({{held}}) h JOIN ({{manager_classes_parse}}) c ON c.mgrno = h.mgrno AND c.year = year(h.rdate)
)
SELECT pr.permno, pr.rdate,
       coalesce((SELECT sum(shares_adj) FROM t WHERE t.permno = pr.permno AND t.rdate = pr.rdate AND isc = 'LVA') / pr.tso, 0) AS io_lva,
       coalesce((SELECT sum(shares_adj) FROM t WHERE t.permno = pr.permno AND t.rdate = pr.rdate AND isc = 'LGR') / pr.tso, 0) AS io_lgr,
       coalesce((SELECT sum(shares_adj) FROM t WHERE t.permno = pr.permno AND t.rdate = pr.rdate AND isc = 'SGR') / pr.tso, 0) AS io_sgr,
       coalesce((SELECT sum(shares_adj) FROM t WHERE t.permno = pr.permno AND t.rdate = pr.rdate AND isc = 'SVA') / pr.tso, 0) AS io_sva
FROM pr
