"""Readers and writers of the service's tables and text files."""
