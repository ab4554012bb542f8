-- Split on runs of spaces, tabs and carriage returns; '.' is NULL; non-integers in integer fields are NULL.
WITH t AS (
    SELECT string_split_regex(regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g'), '[ \t\r]+') AS f
    FROM manager_class_lines
    WHERE regexp_matches(line, '[^ \t\r]')
), v AS (
    SELECT list_transform(f, lambda x: CASE WHEN x = '.' THEN NULL ELSE x END) AS f FROM t
)
SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS mgrno,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS mgrver,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS permkey,
       CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS year,
       f[5] AS type, f[6] AS tqi, f[7] AS p_tqi, f[8] AS isc, f[9] AS p_isc, f[10] AS gsc, f[11] AS p_gsc,
       f[12] AS tax, f[13] AS p_tax
FROM v
