SELECT mgrno, rdate, count(*) AS n_holdings, count(*) FILTER (WHERE p IS NULL) AS n_unpriced,
       coalesce(sum(shares_adj * p), 0) / 1000000.0 AS aum_musd
FROM ({{held}}) GROUP BY mgrno, rdate
