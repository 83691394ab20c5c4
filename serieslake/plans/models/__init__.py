"""Statistical models: approximate profiles, linear trends, forecasts and time series clustering."""
