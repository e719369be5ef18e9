"""End-to-end pipelines that run several jobs in dependency order."""
