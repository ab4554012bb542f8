WITH c AS ({{position_changes}}), sq AS ({{security_quarters}}),
px AS (
    SELECT c.*, n.p AS p_now, pv.p AS p_prev
    FROM c LEFT JOIN sq n ON n.permno = c.permno AND n.qdate = c.rdate
    LEFT JOIN sq pv ON pv.permno = c.permno AND pv.qdate = CAST(date_trunc('quarter', c.rdate) AS DATE) - 1
),
agg AS (
    SELECT mgrno, rdate,
           coalesce(sum(trade * p_now) FILTER (WHERE trade > 0), 0) AS buys,
           coalesce(sum(-trade * p_now) FILTER (WHERE trade < 0), 0) AS sells,
           coalesce(sum(shares_now * p_now), 0) AS aum_now,
           coalesce(sum(shares_prev * p_prev), 0) AS aum_prev
    FROM px GROUP BY mgrno, rdate
)
SELECT *, least(buys, sells) / NULLIF((aum_now + aum_prev) / 2, 0) AS churn FROM agg
