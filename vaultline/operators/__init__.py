"""Generic DataFrame operators: history windows, vault loaders, PIT, marts and checks."""
