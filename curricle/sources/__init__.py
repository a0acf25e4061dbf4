"""Data sources and sinks: the landing folder, JSON files, web services and SQL databases."""
