WITH t AS (
  SELECT coalesce(country, '') AS country, coalesce(year, '') AS year, coalesce(comm_code, '') AS comm_code,
         CASE WHEN regexp_full_match(trade_usd, '[+-]?[0-9]+') THEN TRY_CAST(trade_usd AS BIGINT) END AS usd
  FROM trade_records WHERE flow = 'Export' AND comm_code IS DISTINCT FROM 'TOTAL'
),
g AS (
  SELECT country, year, comm_code, CAST(sum(usd) AS BIGINT) AS export_usd
  FROM t WHERE usd > 0 GROUP BY country, year, comm_code
)
SELECT country, year, comm_code, export_usd,
       (export_usd / sum(export_usd) OVER (PARTITION BY country, year))
       / (sum(export_usd) OVER (PARTITION BY year, comm_code) / sum(export_usd) OVER (PARTITION BY year)) AS advantage
FROM g
