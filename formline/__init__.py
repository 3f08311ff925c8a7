"""formline: football match analytics as Spark jobs.

Stored match files, fetched web pages and squad sheets become clean match
tables; rolling team form that never looks at the match being predicted
feeds a random forest; saved forecasts become dashboard tables, a pick board
and implied odds.  Every job is a plain ``DataFrame -> DataFrame`` function
so the same code serves one league or thousands.
"""

__all__ = ["columns", "session"]
