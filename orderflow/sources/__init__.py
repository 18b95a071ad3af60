"""Readers for topic logs, key#json text files, merchant tables and Avro files."""
