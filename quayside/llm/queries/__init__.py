"""Predefined jobs, each of which applies one operator to the full tables in a corpus directory."""
