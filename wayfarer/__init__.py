"""wayfarer: tourism analytics over mobile-device sightings, as Spark DataFrame jobs.

The package is organised by concern:

- ``sources``: readers and writers (Parquet, JSON, text, delimited text, JDBC).
- ``functions``: column-level building blocks (calendar days, strict parsing,
  brand normalisation, subset expansion).
- ``operators``: table-level DataFrame -> DataFrame operators.
- ``plans``: end-to-end jobs that read a folder of tables and return or write results.
- ``streaming``: Structured Streaming versions of the travel-fact and visit jobs.
- ``cli``: run any job over a folder of tables and write its result.

Every operator is a pure function of DataFrames built from Spark's own
expressions, so Catalyst can push filters into scans, prune columns and plan
partial aggregation; no operator runs Python on the executors.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
