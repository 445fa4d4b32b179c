"""stratus: hourly per-location weather series as Spark jobs.

Landed forecast documents are classified and flattened into an append-only raw
hourly table; the hourly layer keeps the latest complete reading per city and
hour; the daily table rolls that layer up per city, day and coordinates; check
reports guard both published layers. Every step is a DataFrame transformation
that Catalyst plans and Spark executes in parallel.
"""

__all__ = ["schemas"]
