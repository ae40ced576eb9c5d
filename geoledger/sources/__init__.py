"""Readers for the data set's tables and the raw body log."""
