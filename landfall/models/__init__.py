"""Models of arrivals data: seasonality, trends, clustering, forecasting and imputation."""
