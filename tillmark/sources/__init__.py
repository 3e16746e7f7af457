"""Readers and writers for raw exports, CSV, stored marts and scratch tables."""
