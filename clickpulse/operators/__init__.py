"""DataFrame operators: parsing, lookup stores, enrichment joins, metrics and ranking."""
