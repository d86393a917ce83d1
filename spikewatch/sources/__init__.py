"""Readers for the job's inputs: landed tables, topic records, blacklist and settings files."""
