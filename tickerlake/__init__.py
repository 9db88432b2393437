"""Daily equity-price analytics on Spark.

The package turns vendor price snapshots into a typed raw price table, enriches the bars with company and
sector data, derives daily returns and moving averages, rolls company days up by sector, and answers the
market reports (sector performance, top and bottom movers, unusual volume, sector volatility and one
company's trend).  Every step is a function from DataFrames to a DataFrame built from Spark's own
operators, so the same code serves a short watch list or a whole market's history.

Sub-packages:

* ``functions``  column expressions: conformance of vendor values, exact decimal rounding, file stamps
* ``sources``    reading the landing zone and the warehouse tables, wide vendor frames, CSV snapshots
* ``operators``  reusable relational steps: dimension checks, indicators, sector roll-ups, loading
* ``plans``      the jobs and reports that compose the operators
* ``streaming``  the refresh as a Structured Streaming query over arriving snapshot files
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
