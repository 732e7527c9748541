WITH t AS (
  SELECT record_id, coalesce(comm_code, '') AS comm_code,
         CASE WHEN regexp_full_match(trade_usd, '[+-]?[0-9]+') THEN TRY_CAST(trade_usd AS BIGINT) END AS usd,
         CASE WHEN regexp_full_match(weight_kg, '[+-]?[0-9]+') THEN TRY_CAST(weight_kg AS BIGINT) END AS weight
  FROM trade_records
),
p AS (
  SELECT comm_code, sum(usd) / sum(weight) AS usd_per_kg
  FROM t WHERE usd > 0 AND weight > 0 GROUP BY comm_code
)
SELECT record_id, comm_code, usd_per_kg, CASE WHEN usd > 0 THEN usd / usd_per_kg END AS est_weight
FROM t LEFT JOIN p USING (comm_code) WHERE weight IS NULL
