"""Column expressions: timestamps, option codes and user records."""
