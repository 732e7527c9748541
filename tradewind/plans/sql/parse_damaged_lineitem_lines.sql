WITH trades AS (
  SELECT n_name AS country, CAST(year(l_shipdate) AS VARCHAR) AS year, p_name AS commodity,
         CAST(trunc(l_quantity) AS BIGINT) AS weight, CAST(l_orderkey % 100 AS BIGINT) AS bucket
  FROM lineitem
  JOIN part ON l_partkey = p_partkey
  JOIN supplier ON l_suppkey = s_suppkey
  JOIN nation ON s_nationkey = n_nationkey
)
SELECT country, year, commodity, CASE WHEN bucket <> 4 THEN weight END AS weight
FROM trades WHERE bucket NOT IN (0, 1, 2) AND country IS NOT NULL AND year IS NOT NULL
  AND commodity IS NOT NULL AND (weight IS NOT NULL OR bucket = 4)
