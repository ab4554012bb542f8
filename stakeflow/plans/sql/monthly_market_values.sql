WITH rows AS (
    SELECT DISTINCT permno, mthcaldt,
           CASE WHEN isnan(shrout) THEN NULL ELSE shrout END AS shrout,
           CASE WHEN isnan(mthprc) THEN NULL ELSE mthprc END AS mthprc,
           CASE WHEN isnan(mthcumfacpr) THEN NULL ELSE mthcumfacpr END AS mthcumfacpr,
           CASE WHEN isnan(mthcumfacshr) THEN NULL ELSE mthcumfacshr END AS mthcumfacshr
    FROM stock_monthly
    WHERE mthcaldt BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
      AND sharetype = 'NS' AND securitytype = 'EQTY' AND securitysubtype = 'COM'
      AND usincflg = 'Y' AND issuertype IN ('ACOR', 'CORP')
)
SELECT permno, mthcaldt, last_day(mthcaldt) AS mdate,
       CAST(last_day(CAST(date_trunc('quarter', mthcaldt) AS DATE) + INTERVAL 2 MONTH) AS DATE) AS qdate,
       abs(mthprc) / NULLIF(mthcumfacpr, 0) AS p,
       shrout * mthcumfacshr * 1000.0 AS tso,
       (abs(mthprc) / NULLIF(mthcumfacpr, 0)) * (shrout * mthcumfacshr * 1000.0) / 1000000.0 AS me
FROM rows
