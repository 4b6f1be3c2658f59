"""DataFrame -> DataFrame operators, all keyed by contest."""
