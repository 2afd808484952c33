"""Compositions of the operators: feature families, datasets, decisions and reports."""
