"""Data sources and landing storage: the API, the raw log and partitioned directories."""
