"""Named queries: each takes a Spark session and a folder of tables and returns a DataFrame."""
