"""Read-only reports over the star schema and the stored order stream."""
