"""Pure, row-level column expressions."""
