"""Formatting conversations as training text with a loss mask."""
