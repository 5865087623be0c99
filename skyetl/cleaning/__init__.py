"""Parse raw records and messages into typed rows, and define the curated tables that store them."""
