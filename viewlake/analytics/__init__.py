"""Analytics reports. Each function takes event DataFrames and returns a DataFrame."""
