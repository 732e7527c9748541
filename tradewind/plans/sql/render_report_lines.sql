SELECT coalesce(year, '') || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM trade_records GROUP BY coalesce(year, '')
