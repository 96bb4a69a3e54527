"""tidemark: event-stream analytics for a shop's feeds, written as Spark DataFrame jobs.

Operators are plain functions from DataFrame to DataFrame (``operators``), column
helpers live in ``functions``, readers and writers in ``sources`` and ``sinks``,
named jobs over the shop's tables in ``plans`` and live versions of them in
``streaming``.
"""

__version__ = "0.1.0"
