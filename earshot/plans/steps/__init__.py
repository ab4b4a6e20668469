"""Intermediate tables of the main and staged jobs, for debugging a run."""
