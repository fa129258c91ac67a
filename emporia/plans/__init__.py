"""Typed tables, gold marts and reports, as DataFrame plans."""
