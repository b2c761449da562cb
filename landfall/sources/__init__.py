"""Readers and writers for CSV files, message topics, raw tables and job output tables."""
