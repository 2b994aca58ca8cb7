"""Hospital readmission analytics on Spark.

A *release* is a dataset with one row of raw string values per facility and measure. Its key metric
is the excess readmission ratio: predicted over expected readmissions, where above 1 is worse than
expected. The package validates and cleans releases, estimates penalties, ranks rows, and serves
the results as tables, views, extracts, dashboard data and LLM commentary.
"""

__version__ = "0.1.0"
