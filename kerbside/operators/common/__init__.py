"""Domain-independent operators designed to handle data skew."""
