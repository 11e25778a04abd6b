"""Readers and writers of the registry extracts and reports."""
