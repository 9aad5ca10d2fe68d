"""Readers for raw CSV, HTML and JSON inputs, and readers and writers for stored tables."""
