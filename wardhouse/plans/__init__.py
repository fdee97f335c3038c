"""The warehouse, its bronze, silver and gold loads, and their orchestration."""
