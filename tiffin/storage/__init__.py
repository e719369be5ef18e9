"""Storage layer. Writes are idempotent and non-destructive."""
