"""Readers and writers for input tables, CSV files, output tables and the ledger."""
