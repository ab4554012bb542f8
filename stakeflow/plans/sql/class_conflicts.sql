WITH cls AS ({{manager_classes_parse}})
SELECT mgrno, year, count(*) AS n_rows,
       coalesce(list_sort(list(DISTINCT tqi) FILTER (WHERE tqi IS NOT NULL)), []) AS tqis,
       count(DISTINCT tqi) > 1 AS conflicting
FROM cls WHERE mgrno IS NOT NULL AND year IS NOT NULL
GROUP BY mgrno, year HAVING count(*) >= 2
