"""Readers and writers for tables, text layouts, cohort directories and saved vector models."""
