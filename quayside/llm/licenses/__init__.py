"""Detect licence names and licence texts in documents."""
