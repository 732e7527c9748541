WITH trades AS (
  SELECT n_name AS country, CAST(year(l_shipdate) AS VARCHAR) AS year, p_name AS commodity,
         CAST(trunc(l_quantity) AS BIGINT) AS weight, CAST(l_orderkey % 100 AS BIGINT) AS bucket
  FROM lineitem
  JOIN part ON l_partkey = p_partkey
  JOIN supplier ON l_suppkey = s_suppkey
  JOIN nation ON s_nationkey = n_nationkey
)
SELECT 'top_country' AS report, country AS key, CAST(NULL AS VARCHAR) AS detail, transactions AS value FROM (
  SELECT country, transactions FROM (
    SELECT coalesce(country, '') AS country, count(*) AS transactions FROM trades WHERE TRUE
    GROUP BY 1 HAVING count(*) > 0
    UNION ALL SELECT '', 0
  ) ORDER BY transactions DESC, country LIMIT 1
)
UNION ALL
SELECT 'top_commodity_in_country' AS report, commodity AS key, CAST(NULL AS VARCHAR) AS detail, transactions AS value FROM (
  SELECT commodity, transactions FROM (
    SELECT coalesce(commodity, '') AS commodity, count(*) AS transactions FROM trades WHERE country = 'NATION_19'
    GROUP BY 1 HAVING count(*) > 0
    UNION ALL SELECT '', 0
  ) ORDER BY transactions DESC, commodity LIMIT 1
)
UNION ALL
SELECT 'transactions_per_year', coalesce(year, ''), NULL, count(*) FROM trades GROUP BY coalesce(year, '')
UNION ALL
SELECT 'top_commodity' AS report, commodity AS key, CAST(NULL AS VARCHAR) AS detail, transactions AS value FROM (
  SELECT commodity, transactions FROM (
    SELECT coalesce(commodity, '') AS commodity, count(*) AS transactions FROM trades WHERE TRUE
    GROUP BY 1 HAVING count(*) > 0
    UNION ALL SELECT '', 0
  ) ORDER BY transactions DESC, commodity LIMIT 1
)
UNION ALL
SELECT 'top_commodity_in_year' AS report, commodity AS key, CAST(NULL AS VARCHAR) AS detail, transactions AS value FROM (
  SELECT commodity, transactions FROM (
    SELECT coalesce(commodity, '') AS commodity, count(*) AS transactions FROM trades WHERE year = '1998'
    GROUP BY 1 HAVING count(*) > 0
    UNION ALL SELECT '', 0
  ) ORDER BY transactions DESC, commodity LIMIT 1
)
UNION ALL
SELECT 'top_commodity_in_country_year' AS report, commodity AS key, CAST(NULL AS VARCHAR) AS detail, transactions AS value FROM (
  SELECT commodity, transactions FROM (
    SELECT coalesce(commodity, '') AS commodity, count(*) AS transactions FROM trades WHERE country = 'NATION_19' AND year = '1998'
    GROUP BY 1 HAVING count(*) > 0
    UNION ALL SELECT '', 0
  ) ORDER BY transactions DESC, commodity LIMIT 1
)
UNION ALL
SELECT 'heaviest_commodity' AS report, commodity AS key, CAST(NULL AS VARCHAR) AS detail, total_weight AS value FROM (
  SELECT commodity, total_weight FROM (
    SELECT coalesce(commodity, '') AS commodity, CAST(sum(weight) AS BIGINT) AS total_weight FROM trades WHERE TRUE
    GROUP BY 1 HAVING CAST(sum(weight) AS BIGINT) > 0
    UNION ALL SELECT '', 0
  ) ORDER BY total_weight DESC, commodity LIMIT 1
)
UNION ALL
SELECT 'heaviest_commodity_per_year', year, CASE WHEN w > 0 THEN commodity ELSE '' END,
       CASE WHEN w > 0 THEN w ELSE 0 END FROM (
  SELECT year, commodity, w FROM (
    SELECT coalesce(year, '') AS year, coalesce(commodity, '') AS commodity, CAST(sum(weight) AS BIGINT) AS w
    FROM trades GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY w DESC NULLS LAST, commodity) = 1
)
