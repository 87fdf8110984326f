"""Readers and writers for CSV exports, storage layers, versioned tables and scratch space."""
