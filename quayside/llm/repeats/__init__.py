"""Exact substring deduplication using run-length Burrows-Wheeler indexes over shards of related text."""
