SELECT source_file, line_no, count(*) AS deliveries FROM trade_lines GROUP BY 1, 2 HAVING count(*) >= 2
