"""Operators over posts and comments: filters, dedup, ranking, joins, trees, aggregates."""
