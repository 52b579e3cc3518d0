"""Data sources: dictionaries, text file directories and shared storage."""
