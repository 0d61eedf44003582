"""General-purpose DataFrame operators that give exact results even with heavily skewed keys."""
