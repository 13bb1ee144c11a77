"""Readers for the shop's tables, CSV drops and record log."""
