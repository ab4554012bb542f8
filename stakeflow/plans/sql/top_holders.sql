WITH h AS ({{held}}),
r AS (
    SELECT a.permno, a.rdate, a.mgrno, a.shares_adj,
           (SELECT count(*) FROM h b WHERE b.permno = a.permno AND b.rdate = a.rdate
              AND (b.shares_adj > a.shares_adj OR (b.shares_adj = a.shares_adj AND b.mgrno < a.mgrno))) + 1 AS rank,
           a.shares_adj / (SELECT sum(c.shares_adj) FROM h c WHERE c.permno = a.permno AND c.rdate = a.rdate) AS frac_io
    FROM h a
)
SELECT permno, rdate, CAST(rank AS INTEGER) AS rank, mgrno, shares_adj, frac_io FROM r WHERE rank <= 10
