"""wattline: electricity-meter analytics on Spark DataFrames and Structured Streaming.

Raw meter lines and price ticks arrive from a message log. wattline parses and
validates the lines, enriches them from a sensor catalog, prices every reading
with the tariff in force at its own time, computes power and cost, stores the
result as time-series points, and rolls energy and spending up by sensor, room,
home and time window. Every operator is a ``DataFrame -> DataFrame`` function of
built-in Spark expressions, shared by batch and streaming jobs.
"""

__version__ = "0.1.0"
