-- First vintage per manager and report date, flags over the whole history, then the period.
WITH fv AS (
    SELECT mgrno, rdate, min(fdate) AS fdate, year(rdate) * 4 + quarter(rdate) AS qi
    FROM filings
    WHERE mgrno IS NOT NULL AND rdate IS NOT NULL AND fdate IS NOT NULL
    GROUP BY mgrno, rdate
), flagged AS (
    SELECT a.mgrno, a.rdate, a.fdate,
           CASE WHEN coalesce((SELECT max(b.qi) FROM fv b WHERE b.mgrno = a.mgrno AND b.qi < a.qi), -100) < a.qi - 1
                THEN 1 ELSE 0 END AS first_report,
           CASE WHEN coalesce((SELECT min(b.qi) FROM fv b WHERE b.mgrno = a.mgrno AND b.qi > a.qi), 1000000) > a.qi + 1
                THEN 1 ELSE 0 END AS last_report
    FROM fv a
), kept AS (
    SELECT * FROM flagged WHERE rdate BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
)
SELECT k.mgrno, k.rdate, k.fdate, CAST(k.first_report AS INTEGER) AS first_report,
       CAST(k.last_report AS INTEGER) AS last_report,
       (SELECT count(*) FROM kept k2 WHERE k2.rdate = k.rdate) AS num_inst
FROM kept k
