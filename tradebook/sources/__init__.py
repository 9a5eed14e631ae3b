"""Readers and parsers for the raw inputs: exports, rate lists, saved responses, pages."""
