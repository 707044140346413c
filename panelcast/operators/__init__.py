"""Domain-agnostic DataFrame transformations, defined by column roles rather than specific tables."""
