SELECT DISTINCT source_file, line_no, value FROM trade_lines WHERE value <> 'country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category'
