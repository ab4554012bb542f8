SELECT p.mgrno, p.fdate, count(*) AS n_lines, count(DISTINCT p.cusip) AS n_cusips,
       coalesce(sum(CASE WHEN NOT isnan(p.shares) THEN p.shares END), 0) AS total_shares
FROM positions p
WHERE p.mgrno IS NOT NULL AND p.fdate IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM filings f WHERE f.mgrno = p.mgrno AND f.fdate = p.fdate)
GROUP BY p.mgrno, p.fdate
