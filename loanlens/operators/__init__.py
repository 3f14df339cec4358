"""Reusable DataFrame operators: cleaning rules, record versions, ranking, sketches."""
