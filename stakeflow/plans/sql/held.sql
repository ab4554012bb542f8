-- Holdings that count as ownership.
SELECT * FROM ({{holdings}}) WHERE shares_adj > 0
