"""Relational operators: spend totals, identity linkage and top-k selection."""
