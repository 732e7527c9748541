WITH t AS (
  SELECT coalesce(country, '') AS country, coalesce(year, '') AS year,
         coalesce(commodity, '') AS commodity,
         CASE WHEN regexp_full_match(weight_kg, '[+-]?[0-9]+') THEN TRY_CAST(weight_kg AS BIGINT) END AS weight
  FROM trade_records
)
SELECT country,
       CASE WHEN transactions > 0 THEN commodity ELSE '' END AS commodity,
       CASE WHEN transactions > 0 THEN transactions ELSE 0 END AS transactions
FROM (SELECT country, commodity, count(*) AS transactions FROM t GROUP BY country, commodity)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY transactions DESC NULLS LAST, commodity) = 1
