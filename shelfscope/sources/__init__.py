"""Readers and writers: input tables, capture folders, versioned outputs and SQL databases."""
