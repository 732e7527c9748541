WITH l AS (SELECT DISTINCT source_file, line_no, value FROM trade_lines),
f AS (SELECT *, string_split(rtrim(value, ';'), ';') AS fields FROM l)
SELECT source_file, line_no, fields[1] AS country, fields[2] AS year, fields[3] AS comm_code, fields[4] AS commodity, fields[5] AS flow, fields[6] AS trade_usd, fields[7] AS weight_kg, fields[8] AS quantity_name, fields[9] AS quantity, fields[10] AS category
FROM f WHERE len(fields) = 10
