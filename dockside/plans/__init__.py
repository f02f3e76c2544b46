"""Jobs: load tables from a folder, compose operators, return or write results."""
