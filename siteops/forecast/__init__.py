"""Production forecasting and weather effect estimation for any number of daily time series."""
