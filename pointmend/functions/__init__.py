"""Column expressions: key normalisation, version filters, age order and patterns."""
