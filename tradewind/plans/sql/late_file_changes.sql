WITH l AS (SELECT DISTINCT source_file, line_no, landed_at, value FROM trade_lines),
k AS (
  SELECT string_split(rtrim(value, ';'), ';') AS f,
         coalesce(floor(epoch(landed_at) / 86400)
                  - (TRY_CAST(NULLIF(regexp_extract(source_file, '^landing/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE)
                     - DATE '1970-01-01') > 1, false) AS late
  FROM l
),
t AS (
  SELECT f[2] AS year, f[4] AS commodity,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS weight, late
  FROM k WHERE len(f) = 10
),
g AS (
  SELECT year, commodity, CAST(sum(weight) AS BIGINT) AS w_all,
         CAST(sum(weight) FILTER (WHERE NOT late) AS BIGINT) AS w_on, count(*) FILTER (WHERE late) AS late_lines
  FROM t GROUP BY year, commodity
),
a AS (
  SELECT year, CASE WHEN w_all > 0 THEN commodity ELSE '' END AS commodity,
         CASE WHEN w_all > 0 THEN w_all ELSE 0 END AS total_weight
  FROM g QUALIFY row_number() OVER (PARTITION BY year ORDER BY w_all DESC NULLS LAST, commodity) = 1
),
o AS (
  SELECT year, CASE WHEN w_on > 0 THEN commodity ELSE '' END AS commodity,
         CASE WHEN w_on > 0 THEN w_on ELSE 0 END AS total_weight
  FROM g QUALIFY row_number() OVER (PARTITION BY year ORDER BY w_on DESC NULLS LAST, commodity) = 1
),
n AS (SELECT year, CAST(sum(late_lines) AS BIGINT) AS late_lines FROM g GROUP BY year)
SELECT a.year, a.commodity, a.total_weight, o.commodity AS on_time_commodity,
       o.total_weight AS on_time_total_weight, n.late_lines, a.commodity <> o.commodity AS changed
FROM a JOIN o USING (year) JOIN n USING (year)
