SELECT path, zone, dataset, record_no, cells FROM reject_records
