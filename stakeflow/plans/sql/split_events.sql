WITH r AS (
    SELECT DISTINCT permno, mthcaldt, mthcumfacshr AS factor FROM stock_monthly
    WHERE mthcumfacshr IS NOT NULL AND NOT isnan(mthcumfacshr)
), p AS (
    SELECT a.permno, a.mthcaldt, a.factor,
           (SELECT max(b.mthcaldt) FROM r b WHERE b.permno = a.permno AND b.mthcaldt < a.mthcaldt) AS prev_mthcaldt
    FROM r a
)
SELECT p.permno, p.mthcaldt, p.prev_mthcaldt, b.factor AS prev_factor, p.factor,
       b.factor / NULLIF(p.factor, 0) AS split_ratio
FROM p JOIN r b ON b.permno = p.permno AND b.mthcaldt = p.prev_mthcaldt
WHERE b.factor <> p.factor
