"""Training datasets and models for flight delay prediction."""
