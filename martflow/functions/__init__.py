"""Column-level helpers: parsing rules, schemas and time arithmetic."""
