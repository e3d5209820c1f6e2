"""Model lifecycle: drift reports, training records, the registry and decisions based on them."""
