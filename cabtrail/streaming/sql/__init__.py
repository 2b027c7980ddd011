"""Reference SQL (DuckDB) for the final results of the streaming and replay runs."""
