"""Column expressions shared by the models: local dates, rounding, timestamp text."""
