"""Column expressions: code padding, label cleaning, flags and sentinels."""
