WITH t AS ({{typed_holdings}})
SELECT 'type' AS level, rdate, tqi, sum(shares_adj) AS shares, count(*) AS n_rows FROM t GROUP BY rdate, tqi
UNION ALL
SELECT 'quarter', rdate, NULL, sum(shares_adj), count(*) FROM t GROUP BY rdate
UNION ALL
SELECT 'all', NULL, NULL, sum(shares_adj), count(*) FROM t
