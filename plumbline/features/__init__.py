"""Feature store: feature view definition, historical retrieval and the online store."""
