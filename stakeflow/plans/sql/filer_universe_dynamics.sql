WITH fq AS ({{filer_quarters}})
SELECT rdate, count(*) AS n_filers,
       count(*) FILTER (WHERE first_report = 1) AS n_entering,
       count(*) FILTER (WHERE last_report = 1) AS n_leaving,
       count(*) FILTER (WHERE first_report = 1 AND EXISTS (
           SELECT 1 FROM filings f WHERE f.mgrno = fq.mgrno AND f.rdate < fq.rdate)) AS n_returning
FROM fq GROUP BY rdate
