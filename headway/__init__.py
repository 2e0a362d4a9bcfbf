"""headway: timetable coverage analytics on Spark.

Loads dated GTFS feed snapshots, narrows them to one agency, builds a star
schema and measures how many buses per active hour serve each stop on
weekdays and at weekends. Every transformation is a ``DataFrame -> DataFrame``
function; only the modules under ``sources``, ``plans`` and ``streaming``
read or write storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
