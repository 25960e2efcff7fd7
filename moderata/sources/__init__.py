"""Readers and writers: landed tables, the message log, CSV exports and feed listings."""
