-- The binomial expectation is summed with lgamma-based probabilities.
WITH f AS (SELECT *, n_buyers + n_sellers AS n FROM ({{stock_trade_flows}})),
pb AS (SELECT rdate, sum(n_buyers) / sum(n) AS p_bar FROM f WHERE n > 0 GROUP BY rdate),
rows AS (SELECT f.permno, f.rdate, f.n, f.n_buyers / f.n AS p_buy, pb.p_bar FROM f JOIN pb USING (rdate) WHERE f.n >= 5),
adj AS (
    SELECT r.permno, r.rdate,
           CASE WHEN r.p_bar <= 0 OR r.p_bar >= 1 THEN 0.0 ELSE
             sum(exp(lgamma(r.n + 1) - lgamma(k + 1) - lgamma(r.n - k + 1) + k * ln(r.p_bar) + (r.n - k) * ln(1 - r.p_bar))
                 * abs(k / r.n - r.p_bar)) END AS adj_factor
    FROM rows r, LATERAL (SELECT unnest(range(0, CAST(r.n AS BIGINT) + 1)) AS k) ks
    GROUP BY r.permno, r.rdate, r.n, r.p_bar
)
SELECT r.permno, r.rdate, r.n AS n_traders, r.p_buy, r.p_bar, a.adj_factor, abs(r.p_buy - r.p_bar) - a.adj_factor AS herding
FROM rows r JOIN adj a ON a.permno = r.permno AND a.rdate = r.rdate
