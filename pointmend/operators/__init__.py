"""DataFrame operators: history, detection, matching, checks, changes and reports."""
