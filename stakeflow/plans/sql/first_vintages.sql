SELECT mgrno, rdate, min(fdate) AS fdate, count(DISTINCT fdate) AS n_vintages
FROM filings
WHERE mgrno IS NOT NULL AND rdate IS NOT NULL AND fdate IS NOT NULL
GROUP BY mgrno, rdate
