"""barforge: OHLCV market-bar loading and aggregation on Apache Spark.

The package turns landed vendor data (trade feeds, 1-minute bar stores, REST
responses, constituent pages and progress documents) into bar tables at any
timeframe, plans incremental daily loads, and reports on every run. Everything
is expressed as DataFrame transformations so Catalyst plans the work and the
cluster scales it.
"""

__version__ = "0.1.0"
