"""Main text extraction for web pages, based on the structure shared by pages on the same host."""
