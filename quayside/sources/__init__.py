"""Data sources and sinks: input tables, stored tables, whole files and the weather service."""
