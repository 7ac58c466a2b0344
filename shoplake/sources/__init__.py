"""Readers of the shop's tables, the landing-file parser and written tables."""
