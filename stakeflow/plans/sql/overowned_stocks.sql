WITH p AS (SELECT * FROM ({{ownership_panel}}) WHERE io_g1 = 1), h AS ({{held}}),
top AS (
    SELECT a.permno, a.rdate, a.mgrno, a.shares_adj FROM h a
    WHERE NOT EXISTS (SELECT 1 FROM h b WHERE b.permno = a.permno AND b.rdate = a.rdate
                        AND (b.shares_adj > a.shares_adj OR (b.shares_adj = a.shares_adj AND b.mgrno < a.mgrno)))
)
SELECT p.permno, p.rdate, p.ior, p.numowners, p.tso, t.mgrno AS top_mgrno, t.shares_adj AS top_shares_adj,
       t.shares_adj / p.io_total AS top_fraction
FROM p LEFT JOIN top t ON t.permno = p.permno AND t.rdate = p.rdate
