SELECT * EXCLUDE sent_at FROM text_records
