"""Readers and writers: project tables, landed JSON, published CSV, staged text and versioned tables."""
