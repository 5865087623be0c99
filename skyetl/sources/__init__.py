"""Readers for the raw zone, incoming CSV files and message topics."""
