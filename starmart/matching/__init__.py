"""Matching plays to the catalogue: rule comparison, and diagnosis and rematching of unmatched plays."""
