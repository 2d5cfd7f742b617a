"""Shared utilities for corpus operators: array helpers, tokenization and block-wise shuffles."""
