"""Column expression helpers for text, tokens, arrays, dates and scores."""
