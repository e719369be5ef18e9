"""Batch jobs that create, load, validate and repair the star schema."""
