"""Historical service metrics derived from stored poll facts."""
