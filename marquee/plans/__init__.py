"""Daily jobs that load API responses into raw files and the bronze, silver and dimension tables."""
