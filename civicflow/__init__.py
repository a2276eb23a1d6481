"""civicflow: Spark jobs that turn departmental civic records into clean, located, publishable tables.

The library is a set of ``DataFrame -> DataFrame`` and ``Column -> Column`` functions
(``functions``, ``operators``, ``sources``, ``sinks``), the publication jobs composed from them
(``plans``) and their incremental forms on Structured Streaming (``streaming``).
"""

__version__ = "0.1.0"
