WITH t AS (
  SELECT coalesce(country, '') AS country, coalesce(year, '') AS year, coalesce(commodity, '') AS commodity, flow,
         CASE WHEN regexp_full_match(trade_usd, '[+-]?[0-9]+') THEN TRY_CAST(trade_usd AS BIGINT) END AS usd
  FROM trade_records WHERE comm_code IS DISTINCT FROM 'TOTAL'
),
g AS (
  SELECT country, year, CAST(coalesce(sum(usd) FILTER (WHERE flow = 'Export'), 0) AS BIGINT) AS exports_usd,
         CAST(coalesce(sum(usd) FILTER (WHERE flow = 'Import'), 0) AS BIGINT) AS imports_usd
  FROM t GROUP BY country, year
),
e AS (
  SELECT country, year, commodity, CAST(sum(usd) AS BIGINT) AS usd
  FROM t WHERE flow = 'Export' GROUP BY country, year, commodity HAVING sum(usd) > 0
  QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY sum(usd) DESC, commodity) = 1
)
SELECT country, year, exports_usd, imports_usd, exports_usd - imports_usd AS balance_usd,
       coalesce(e.commodity, '') AS top_export,
       CASE WHEN exports_usd > 0 THEN e.usd / exports_usd END AS top_export_share
FROM g LEFT JOIN e USING (country, year)
