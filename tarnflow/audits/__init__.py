"""Data quality checks and monitoring for the bronze, silver and gold layers."""
