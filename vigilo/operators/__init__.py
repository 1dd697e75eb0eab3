"""DataFrame operators: relational helpers, checks, reconciliation, preparation."""
