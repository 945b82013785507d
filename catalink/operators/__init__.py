"""DataFrame-to-DataFrame operators: filters, catalogue selection, search, cache, reports, graph."""
