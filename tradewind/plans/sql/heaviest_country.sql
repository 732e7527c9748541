WITH t AS (
  SELECT coalesce(country, '') AS country, coalesce(year, '') AS year,
         coalesce(commodity, '') AS commodity,
         CASE WHEN regexp_full_match(weight_kg, '[+-]?[0-9]+') THEN TRY_CAST(weight_kg AS BIGINT) END AS weight
  FROM trade_records
)
SELECT country, total_weight FROM (
  SELECT country, CAST(sum(weight) AS BIGINT) AS total_weight FROM t
  GROUP BY country HAVING CAST(sum(weight) AS BIGINT) > 0
  UNION ALL SELECT '', 0
) ORDER BY total_weight DESC, country LIMIT 1
