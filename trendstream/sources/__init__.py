"""Readers for the project tables, record streams and rotated log files."""
