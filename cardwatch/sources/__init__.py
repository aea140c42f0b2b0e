"""Readers of tables, extracts, workbooks and the landing folder."""
