"""Jobs that test and document the landed clinic tables."""
