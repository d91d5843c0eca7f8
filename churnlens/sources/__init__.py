"""Readers and writers: raw tables, raw event files, stored tables and CSV exports."""
