WITH t AS (
  SELECT coalesce(country, '') AS country, coalesce(year, '') AS year,
         coalesce(commodity, '') AS commodity,
         CASE WHEN regexp_full_match(weight_kg, '[+-]?[0-9]+') THEN TRY_CAST(weight_kg AS BIGINT) END AS weight
  FROM trade_records
)
SELECT country,
       CASE WHEN total_weight > 0 THEN commodity ELSE '' END AS commodity,
       CASE WHEN total_weight > 0 THEN total_weight ELSE 0 END AS total_weight
FROM (SELECT country, commodity, CAST(sum(weight) AS BIGINT) AS total_weight FROM t GROUP BY country, commodity)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY total_weight DESC NULLS LAST, commodity) = 1
