WITH t AS (
  SELECT coalesce(country, '') AS country, coalesce(year, '') AS year,
         coalesce(commodity, '') AS commodity,
         CASE WHEN regexp_full_match(weight_kg, '[+-]?[0-9]+') THEN TRY_CAST(weight_kg AS BIGINT) END AS weight
  FROM trade_records
)
SELECT commodity, count(*) AS transactions FROM t GROUP BY commodity ORDER BY commodity
