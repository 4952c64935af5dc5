SELECT clinic_id, money AS amount FROM current_sales WHERE money IS NOT NULL
