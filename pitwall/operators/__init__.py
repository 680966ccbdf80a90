"""Relational building blocks: checks, joins, deduplication, change data and graph algorithms."""
