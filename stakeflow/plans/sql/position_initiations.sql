SELECT permno, rdate,
       count(*) FILTER (WHERE shares_prev = 0 AND shares_now > 0) AS n_initiations,
       count(*) FILTER (WHERE shares_prev > 0 AND shares_now = 0) AS n_terminations,
       count(*) FILTER (WHERE shares_prev > 0 AND shares_now > 0) AS n_continuing,
       count(*) FILTER (WHERE shares_prev = 0 AND shares_now > 0) - count(*) FILTER (WHERE shares_prev > 0 AND shares_now = 0)
         AS net_owner_change
FROM ({{position_changes}}) GROUP BY permno, rdate
