SELECT * EXCLUDE has_total FROM csv_records
