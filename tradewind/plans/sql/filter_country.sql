SELECT record_id, country, year, comm_code, commodity, flow, trade_usd, weight_kg, quantity_name, quantity, category, loaded_at FROM trade_records WHERE country = 'Brazil'
