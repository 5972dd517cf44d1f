"""newswire: news-event analytics as Spark DataFrame jobs.

Operators take DataFrames and return DataFrames; nothing here starts a
session or names a storage location.  See ``newswire.plans.jobs`` for
ready-made jobs that read a table folder and run one analysis.
"""

__version__ = "0.1.0"
