"""Execution planning: splitting skewed series, choosing join strategies and using shared storage."""
