"""Data sources and sinks: CSV uploads, tables, databases and JSON exports."""
