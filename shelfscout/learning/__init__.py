"""Models trained on relevance grades, product text and the search log, stored as plain tables."""
