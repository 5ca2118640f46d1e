"""Declared schemas, readers and writers for the film tables."""
