SELECT DISTINCT mgrno, fdate, cusip, shares, change, sole, shared, novote FROM positions
WHERE mgrno IS NOT NULL AND fdate IS NOT NULL AND cusip IS NOT NULL AND shares > 0 AND NOT isnan(shares)
