WITH fq AS ({{filer_quarters}}),
typed AS (
    SELECT fq.*, (SELECT min(f.typecode) FROM filings f
                  WHERE f.mgrno = fq.mgrno AND f.rdate = fq.rdate AND f.fdate = fq.fdate) AS typecode
    FROM fq
)
SELECT rdate, typecode, count(*) AS n_filers, count(*) FILTER (WHERE first_report = 1) AS n_entering
FROM typed GROUP BY rdate, typecode
