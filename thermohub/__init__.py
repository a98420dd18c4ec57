"""Sensor telemetry analytics on Spark.

Device messages from a fleet of temperature and humidity sensors are parsed,
curated, routed, scored by an anomaly classifier and kept ready for
monitoring, as batch jobs and as Structured Streaming queries.

Layers: ``functions`` (column expressions), ``sources`` (tables, the message
log, sinks), ``operators`` (DataFrame to DataFrame steps), ``streaming``
(stateful and streaming jobs) and ``plans`` (the named jobs, each a function
of the session and the folder holding the tables).
"""

__version__ = "0.1.0"
