"""Source data readers for raw tables, paginated JSON and CSV files."""
