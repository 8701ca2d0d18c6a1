"""Readers for files, streams, SQL queries and generated rows."""
