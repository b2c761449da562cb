SELECT anio, month_no, nacionalidad, n_records, visitors, max_total FROM monthly_sums
