SELECT permno, rdate, count(*) FILTER (WHERE trade > 0) AS n_buyers, count(*) FILTER (WHERE trade < 0) AS n_sellers,
       count(*) FILTER (WHERE trade = 0) AS n_unchanged, sum(trade) AS net_trade,
       coalesce(sum(trade) FILTER (WHERE trade > 0), 0) AS gross_buys,
       coalesce(sum(-trade) FILTER (WHERE trade < 0), 0) AS gross_sells
FROM ({{position_changes}}) GROUP BY permno, rdate
