"""Sluice: typed tables and analytical reports from landed API feeds, on Spark.

Layers:

* ``sluice.sources`` - declared feed schemas, payload readers and table sinks;
* ``sluice.functions`` - column expressions (time, text, codes);
* ``sluice.operators`` - reusable DataFrame operators (reshaping, cleaning,
  joins, aggregates, windows, set operations);
* ``sluice.plans`` - domain jobs: transit, sports media, drug safety, books,
  ridership;
* ``sluice.streaming`` - Structured Streaming loads built on the same jobs.
"""

__version__ = "0.1.0"
