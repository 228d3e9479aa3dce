"""Readers and writers for input tables, search responses, pages, CSV, JSON and versioned tables."""
