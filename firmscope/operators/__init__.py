"""DataFrame operators: cleaning, enrichment, lookups, features, reports, graph and sketches."""
