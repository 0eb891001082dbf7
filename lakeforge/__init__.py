"""lakeforge: retail landing data to bronze, silver and gold tables with
PySpark DataFrame and Structured Streaming jobs."""
