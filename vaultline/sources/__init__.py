"""Readers and conformers for landed feeds, reference lists and extracts."""
