"""threadmill: forum posts and comment threads refined into analysis-ready tables on Spark.

Every operator is a plain function over DataFrames (or Columns), usable in batch jobs and in
Structured Streaming alike.  Importing the package starts nothing; callers supply the session.

Subpackages: ``functions`` (Column expressions), ``operators`` (DataFrame operators),
``sources`` (readers and sinks), ``plans`` (end-to-end batch jobs) and ``streaming``
(Structured Streaming jobs); ``schemas`` declares every table and message.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
