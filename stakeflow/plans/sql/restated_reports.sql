SELECT mgrno, rdate, count(DISTINCT fdate) AS n_vintages, min(fdate) AS first_fdate, max(fdate) AS last_fdate,
       count(DISTINCT mgrname) AS n_names
FROM filings WHERE mgrno IS NOT NULL AND rdate IS NOT NULL AND fdate IS NOT NULL
GROUP BY mgrno, rdate HAVING count(DISTINCT fdate) >= 2
