"""Tests for the skyetl library."""
