WITH pairs AS (SELECT DISTINCT ncusip, permno FROM security_names WHERE ncusip IS NOT NULL)
SELECT a.ncusip, a.permno, (SELECT count(*) FROM pairs b WHERE b.ncusip = a.ncusip) AS n_permnos FROM pairs a
