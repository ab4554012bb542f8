-- Security quarters that form panel rows, with total institutional shares.
WITH sq AS ({{security_quarters}}), h AS ({{held}})
SELECT sq.permno, sq.qdate AS rdate, sq.tso,
       (SELECT sum(h.shares_adj) FROM h WHERE h.permno = sq.permno AND h.rdate = sq.qdate) AS io_total
FROM sq WHERE sq.tso > 0
