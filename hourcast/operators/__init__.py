"""Reusable DataFrame transformations. They do not read the system clock or write tables.

Most take *facts*: `(series_id, ts, fact)` with one non-null fact per process and hour. Where
an operator accepts `keys`, those columns identify a series in place of `series_id`.
"""
