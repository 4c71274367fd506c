"""Relational operators: staging, business questions, quality checks, marts and analytics."""
