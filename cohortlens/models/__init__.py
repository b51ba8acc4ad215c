"""Model fitting and resampling for portfolio data."""
