"""Readers of landed tables and of the message topic, and the table sinks."""
