"""Readers for the survey tables and writers of merge snapshots."""
