SELECT kind, count(*) AS records FROM (
  SELECT CASE
    WHEN weight_kg IS NULL THEN 'null'
    WHEN weight_kg = '' THEN 'blank'
    WHEN w IS NULL THEN 'bad'
    WHEN w = 0 THEN 'zero'
    WHEN w BETWEEN -2147483648 AND -1 THEN 'negative'
    WHEN w BETWEEN 1 AND 2147483647 THEN 'positive'
    ELSE 'beyond_32_bit' END AS kind
  FROM (SELECT weight_kg, CASE WHEN regexp_full_match(weight_kg, '[+-]?[0-9]+') THEN TRY_CAST(weight_kg AS BIGINT) END AS w FROM trade_records)
) GROUP BY kind
