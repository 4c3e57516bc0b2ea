"""Domain-agnostic DataFrame operators that take keys, columns and limits as arguments."""
