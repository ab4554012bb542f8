WITH rows AS (SELECT DISTINCT * FROM positions WHERE cusip IS NOT NULL AND shares > 0 AND NOT isnan(shares))
SELECT cusip, count(*) AS n_lines, count(DISTINCT mgrno) AS n_managers, min(fdate) AS first_fdate,
       max(fdate) AS last_fdate, sum(shares) AS total_shares
FROM rows
WHERE cusip NOT IN (SELECT ncusip FROM security_names WHERE ncusip IS NOT NULL)
GROUP BY cusip
