"""tallyhouse: a Spark warehouse of parliamentary votes built from change feeds.

Raw change logs (one append-only table per source entity) are resolved to current
state, shaped into dimensions, bridges and facts, aggregated into additive marts and
report tables, and checked by data-quality jobs. Every step is a DataFrame
transformation that Catalyst plans; nothing is collected to the driver.
"""

__all__ = ["specs", "session"]
