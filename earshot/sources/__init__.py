"""Readers and writers for input feeds, CSV outputs, stored tables, models and scratch space."""
