"""Models trained on trips. Each aggregates the trips in one pass and iterates only over the small aggregates."""
