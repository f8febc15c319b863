"""Readers and writers for raw CSV files, input tables, published outputs and scratch storage."""
