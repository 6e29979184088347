"""Column expressions: arithmetic on dirty sensor values, rolling statistics, dates and threshold rules."""
