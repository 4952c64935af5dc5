"""Benchmark contamination detection for corpora, including lightly edited copies."""
