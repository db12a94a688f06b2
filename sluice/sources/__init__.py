"""Readers and writers: tables, text, generated rows, topics, databases and file sinks."""
