"""Readers and writers for record logs, text files and stored tables."""
