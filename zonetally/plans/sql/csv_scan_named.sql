SELECT path, zone, record_no, table_name, row_key, row_values FROM copy_rows
