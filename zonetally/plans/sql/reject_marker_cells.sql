SELECT path, zone, record_no, cell_no::INTEGER AS cell_no, marker, message FROM hits
