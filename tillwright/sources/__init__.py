"""Readers and writers for raw exports, CSV and SQL files, the warehouse and scratch tables."""
