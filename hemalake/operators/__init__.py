"""Schema-agnostic DataFrame operators. Column names, thresholds and rules are passed as arguments."""
