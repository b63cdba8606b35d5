"""DataFrame operators: enrichment, reports, checks, labels, gas and logs."""
