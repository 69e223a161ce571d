"""DataFrame-to-DataFrame operators: preparation, outcomes, aggregates,
results roll-ups and statistics."""
