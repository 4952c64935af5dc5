"""Jobs that build warehouse models and reports from the landed clinic tables."""
