"""Data quality checks for missing, duplicate or malformed feed records that the load jobs silently ignore."""
