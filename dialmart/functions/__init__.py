"""The rules for single values, as native column expressions."""
