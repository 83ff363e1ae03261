"""Relational operators that Spark has no single built-in for, composed from
joins, aggregates and windows."""
