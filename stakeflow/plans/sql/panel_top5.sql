WITH p AS ({{ownership_panel}}), h AS ({{held}}),
r AS (
    SELECT a.permno, a.rdate, a.shares_adj
    FROM h a
    WHERE (SELECT count(*) FROM h b WHERE b.permno = a.permno AND b.rdate = a.rdate
             AND (b.shares_adj > a.shares_adj OR (b.shares_adj = a.shares_adj AND b.mgrno < a.mgrno))) < 5
)
SELECT p.permno, p.rdate, p.tso, p.io_total,
       (SELECT sum(r.shares_adj) FROM r WHERE r.permno = p.permno AND r.rdate = p.rdate) AS top_sum
FROM p
