WITH t AS (SELECT country, year, coalesce(commodity, '') AS commodity FROM trade_records),
by_country AS (
  SELECT country, commodity, count(*) AS n FROM t WHERE country IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY n DESC, commodity) = 1),
by_year AS (
  SELECT year, commodity, count(*) AS n FROM t WHERE year IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY n DESC, commodity) = 1),
by_both AS (
  SELECT country, year, commodity, count(*) AS n FROM t
  WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY n DESC, commodity) = 1)
SELECT r.request_id, r.report,
       coalesce(c.commodity, y.commodity, b.commodity, '') AS commodity,
       coalesce(c.n, y.n, b.n, 0) AS transactions
FROM report_requests r
LEFT JOIN by_country c ON r.report = 'top_commodity_in_country' AND r.country = c.country
LEFT JOIN by_year y ON r.report = 'top_commodity_in_year' AND r.year = y.year
LEFT JOIN by_both b ON r.report = 'top_commodity_in_country_year' AND r.country = b.country AND r.year = b.year
