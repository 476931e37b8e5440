"""Readers of raw feeds and earlier state, and writers of tables, quarantines and reports."""
