WITH l AS (SELECT source_file, line_no, value, count(*) AS deliveries FROM trade_lines GROUP BY 1, 2, 3),
f AS (SELECT *, string_split(rtrim(value, ';'), ';') AS fields FROM l),
j AS (SELECT source_file, deliveries, CASE WHEN len(fields) <> 10 THEN 'field_count'
  WHEN fields[7] <> '' AND CASE WHEN regexp_full_match(fields[7], '[+-]?[0-9]+') THEN TRY_CAST(fields[7] AS BIGINT) END IS NULL THEN 'bad_weight' END AS reason FROM f)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS loaded,
       count(*) FILTER (WHERE reason = 'field_count') AS bad_field_count,
       count(*) FILTER (WHERE reason = 'bad_weight') AS bad_weight,
       CAST(sum(deliveries) AS BIGINT) AS deliveries
FROM j GROUP BY source_file
