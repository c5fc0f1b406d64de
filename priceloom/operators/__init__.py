"""Generic DataFrame operators that handle key skew. They contain no business logic."""
