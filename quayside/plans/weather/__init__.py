"""Weather pipeline jobs, from fetching weekly data to exporting its summary."""
