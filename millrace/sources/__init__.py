"""Readers and writers: declared table schemas, text layouts and versioned output tables."""
