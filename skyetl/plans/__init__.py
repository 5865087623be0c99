"""Batch jobs and reports: loads, KPIs, the reporting schema and weather-related delay analysis."""
