SELECT ncusip, count(DISTINCT permno) AS n_permnos, list_sort(list(DISTINCT permno)) AS permnos
FROM security_names WHERE ncusip IS NOT NULL
GROUP BY ncusip HAVING count(DISTINCT permno) >= 2
