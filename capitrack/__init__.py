"""capitrack: Spark jobs for tracking a portfolio of school capital projects.

Monthly spreadsheet submissions from school boards are harvested into a
project history, a current snapshot is derived from it, statuses are
computed, the data is checked against business rules and funding analyses
and management reports are produced.  Every job is a function from
DataFrames to a DataFrame; the ``jobs`` module wires them to Parquet tables,
and ``toolkit.jobs`` puts each general operator to work on the same tables.
"""

__all__ = ["jobs", "session", "toolkit"]
