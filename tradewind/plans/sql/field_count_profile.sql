WITH l AS (SELECT DISTINCT source_file, line_no, value FROM trade_lines),
f AS (SELECT *, string_split(rtrim(value, ';'), ';') AS fields FROM l)
SELECT CAST(len(fields) AS INTEGER) AS n_fields, count(*) AS lines FROM f GROUP BY 1
