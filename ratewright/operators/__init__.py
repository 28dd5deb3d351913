"""Domain-agnostic DataFrame operators. None of them sends a whole table or all rows of a hot key to a single task."""
