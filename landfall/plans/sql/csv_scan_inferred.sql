SELECT * FROM rate_periods
