"""Shared operators for tokenization, detection and spans, with standalone jobs for each."""
