"""DataFrame-to-DataFrame operators over the typed panel and derived tables."""
