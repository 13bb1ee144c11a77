"""Data quality checks for business rules, keys, delivered files and the record log."""
