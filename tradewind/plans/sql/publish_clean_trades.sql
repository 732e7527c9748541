WITH k AS (
  SELECT arg_min(record_id, (loaded_at, record_id)) AS record_id, coalesce(country, '') AS country, year, comm_code,
         coalesce(commodity, '') AS commodity, flow, trade_usd, weight_kg, count(*) AS copies
  FROM trade_records r
  GROUP BY r.country, year, comm_code, r.commodity, flow, trade_usd, weight_kg, quantity_name, quantity, category
),
c AS (
  SELECT lower(trim(country, ' ')) AS folded, country AS used FROM k GROUP BY country
  QUALIFY row_number() OVER (PARTITION BY lower(trim(country, ' ')) ORDER BY count(*) DESC, country) = 1
),
m AS (
  SELECT lower(trim(commodity, ' ')) AS folded, commodity AS used FROM k GROUP BY commodity
  QUALIFY row_number() OVER (PARTITION BY lower(trim(commodity, ' ')) ORDER BY count(*) DESC, commodity) = 1
)
SELECT record_id, c.used AS country, year, comm_code, m.used AS commodity, flow,
       CASE WHEN regexp_full_match(trade_usd, '[+-]?[0-9]+') THEN TRY_CAST(trade_usd AS BIGINT) END AS trade_usd,
       CASE WHEN regexp_full_match(weight_kg, '[+-]?[0-9]+') THEN TRY_CAST(weight_kg AS BIGINT) END AS weight,
       copies
FROM k JOIN c ON c.folded = lower(trim(k.country, ' ')) JOIN m ON m.folded = lower(trim(k.commodity, ' '))
