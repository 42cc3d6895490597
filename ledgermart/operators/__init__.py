"""General DataFrame operators that stay distributed when keys are skewed or data is large."""
