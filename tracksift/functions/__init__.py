"""Column expressions over log fields: parsing, classification, matching."""
