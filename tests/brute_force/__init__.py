"""Brute-force reference implementations of the library's rules in pure Python, used as test oracles."""
