"""tickloom: a Spark-native market-data warehouse.

Turns a trade topic into event-time one-minute OHLCV bars (keeping late and
malformed records), lands exchange candle pages into a day/symbol partitioned
layer behind a completeness gate, models candles as a star schema with a Type 2
symbol dimension, reconciles the stream against the exchange candles minute by
minute, and runs the data-quality and stream-health checks around all of it.

Every operator is a function from DataFrames to DataFrames; I/O sits at the
edges in ``tickloom.sources`` and job wiring in ``tickloom.plans``.
"""

__all__ = ["session", "schemas"]
