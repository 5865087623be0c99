"""Data quality and governance: rules, quarantines, profiles, run metrics and the catalog."""
