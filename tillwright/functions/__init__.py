"""Generic column expressions and DataFrame utilities, independent of the retail schema."""
