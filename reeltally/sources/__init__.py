"""Data sources and sinks: source tables, stored results and scratch space."""
