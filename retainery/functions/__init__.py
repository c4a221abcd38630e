"""Column expressions: distribution tails, log-factorials and rounding."""
