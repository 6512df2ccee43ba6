"""Readers for the event log and its companion tables, and SQL views over them."""
