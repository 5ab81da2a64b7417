SELECT * FROM gates WHERE check_name = 'raw_rows_reconciled'
