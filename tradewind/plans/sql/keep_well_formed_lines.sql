WITH l AS (SELECT DISTINCT source_file, line_no, value FROM trade_lines),
f AS (SELECT *, string_split(rtrim(value, ';'), ';') AS fields FROM l)
SELECT source_file, line_no, value FROM f WHERE len(fields) = 10
