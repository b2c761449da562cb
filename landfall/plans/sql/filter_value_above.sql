SELECT * FROM rate_periods WHERE valor > 5000
