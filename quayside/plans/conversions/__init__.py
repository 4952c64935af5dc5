"""Jobs that convert tables between file formats."""
