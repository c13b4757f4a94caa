"""Whole jobs: merges, audits, reports and snapshot publishing."""
