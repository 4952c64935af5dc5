"""Shared operator utilities: task-side NumPy and Arrow helpers, document handling and scratch tables."""
