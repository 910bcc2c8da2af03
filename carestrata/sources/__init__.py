"""Readers and writers for input tables, note files, the warehouse and shared scratch space."""
