"""gaugeworks: a sensor-telemetry warehouse built from Spark DataFrame operations.

Stations, the quantities they measure and the readings they report arrive as landed
list responses, latest-reading polls and daily archive files. The package stages them,
keeps type-2 history of the dimensions, upserts a readings fact, derives marts and runs
data-quality checks. Every operator is a function of DataFrames; I/O lives in
``sources`` and the multi-step jobs in ``plans`` and ``streaming``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
