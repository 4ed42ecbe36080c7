"""DataFrame-to-DataFrame operators: extraction, cleaning, constraints, keyed merges and reports."""
