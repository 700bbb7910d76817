"""Brute-force Python reference implementations of queries that SQL cannot express. Tables are lists of dicts."""
