"""Brute-force Python reference implementations of the jobs that SQL cannot express, for small tables.

Each function is named after its job, takes the input tables as lists of dicts, and yields the expected rows.
"""
