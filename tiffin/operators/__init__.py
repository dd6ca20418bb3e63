"""Domain-independent DataFrame operators, all of which tolerate skewed keys."""
