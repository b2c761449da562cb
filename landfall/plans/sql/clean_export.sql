SELECT *, coalesce(total > 50000, false) AS is_outlier FROM filled_arrivals
