"""Reusable relational operators: version choice, stored-table maintenance, ranks."""
