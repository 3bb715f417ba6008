"""Rating, estimation and forecasting models fitted on the player logs and games."""
