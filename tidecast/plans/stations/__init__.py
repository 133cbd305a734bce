"""Monthly CO2 time series analysis for air monitoring stations."""
