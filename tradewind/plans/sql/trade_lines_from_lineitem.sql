WITH trades AS (
  SELECT n_name AS country, CAST(year(l_shipdate) AS VARCHAR) AS year, p_name AS commodity,
         CAST(trunc(l_quantity) AS BIGINT) AS weight, CAST(l_orderkey % 100 AS BIGINT) AS bucket
  FROM lineitem
  JOIN part ON l_partkey = p_partkey
  JOIN supplier ON l_suppkey = s_suppkey
  JOIN nation ON s_nationkey = n_nationkey
)
SELECT country || ';' || year || ';x;' || commodity || ';x;x;'
       || CASE WHEN bucket = 4 THEN '' ELSE CAST(weight AS VARCHAR) END
       || CASE bucket WHEN 0 THEN ';x;x' WHEN 1 THEN ';x;x;x;x' WHEN 2 THEN ';x;x;'
                      WHEN 3 THEN ';x;x;x;;' ELSE ';x;x;x' END AS value
FROM trades
