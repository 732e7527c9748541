WITH l AS (SELECT DISTINCT source_file, line_no, landed_at, value FROM trade_lines),
f AS (SELECT *, string_split(rtrim(value, ';'), ';') AS fields FROM l)
SELECT source_file, line_no, landed_at, fields[1] AS country, fields[2] AS year, fields[3] AS comm_code,
       fields[4] AS commodity, fields[5] AS flow, fields[6] AS trade_usd, CASE WHEN regexp_full_match(fields[7], '[+-]?[0-9]+') THEN TRY_CAST(fields[7] AS BIGINT) END AS weight,
       fields[8] AS quantity_name, fields[9] AS quantity, fields[10] AS category
FROM f
WHERE len(fields) = 10 AND (fields[7] = '' OR CASE WHEN regexp_full_match(fields[7], '[+-]?[0-9]+') THEN TRY_CAST(fields[7] AS BIGINT) END IS NOT NULL)
