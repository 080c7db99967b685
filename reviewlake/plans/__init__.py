"""Named jobs composed from the operators: curation, aggregates, star schema, reports."""
