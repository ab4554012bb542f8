WITH h AS ({{holdings}})
SELECT permno, rdate, count(*) AS numowners, CAST(sum(first_report) AS BIGINT) AS newinst,
       CAST(sum(last_report) AS BIGINT) AS oldinst, max(num_inst) AS numinst,
       sum(shares_adj) AS io_total, sum(shares_adj * shares_adj) AS io_ss
FROM h WHERE shares_adj > 0
GROUP BY permno, rdate
