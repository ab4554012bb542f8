WITH rows AS (
    SELECT *, CAST(last_day(CAST(date_trunc('quarter', mthcaldt) AS DATE) + INTERVAL 2 MONTH) AS DATE) AS qdate
    FROM stock_monthly
    WHERE mthcaldt BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
      AND sharetype = 'NS' AND securitytype = 'EQTY' AND securitysubtype = 'COM'
      AND usincflg = 'Y' AND issuertype IN ('ACOR', 'CORP')
), d AS (SELECT qdate, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM rows) GROUP BY qdate)
SELECT r.qdate, count(*) AS n_rows,
       count(*) FILTER (WHERE mthprc < 0) AS n_negative_price,
       count(*) FILTER (WHERE mthprc IS NULL OR isnan(mthprc)) AS n_missing_price,
       count(*) FILTER (WHERE mthcumfacpr = 0) AS n_zero_price_factor,
       count(*) FILTER (WHERE mthcumfacshr IS NULL OR isnan(mthcumfacshr)) AS n_missing_share_factor,
       count(*) FILTER (WHERE shrout IS NULL OR isnan(shrout) OR shrout <= 0) AS n_bad_shrout,
       count(*) - any_value(d.n_distinct) AS n_repeated
FROM rows r JOIN d ON d.qdate = r.qdate
GROUP BY r.qdate
