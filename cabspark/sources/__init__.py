"""Readers and writers: feed folders, catalog tables, CSV exports and JDBC."""
