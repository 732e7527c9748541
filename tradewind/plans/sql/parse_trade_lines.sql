WITH l AS (SELECT DISTINCT source_file, line_no, value FROM trade_lines),
f AS (SELECT *, string_split(rtrim(value, ';'), ';') AS fields FROM l)
SELECT source_file, line_no, fields[1] AS country, fields[2] AS year, fields[3] AS comm_code,
       fields[4] AS commodity, CASE WHEN regexp_full_match(fields[7], '[+-]?[0-9]+') THEN TRY_CAST(fields[7] AS BIGINT) END AS weight
FROM f WHERE len(fields) = 10
