"""Feed readers (delivered CSV and JSON files) and SQL registration of tables."""
