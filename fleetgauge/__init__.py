"""Cloud utilization and waste analytics on Spark.

The jobs in :mod:`fleetgauge.plans` and :mod:`fleetgauge.streaming` use landed inventory and
monitoring data to report machine utilization, idle or stale storage, and gaps in monitoring
coverage.
"""

__version__ = "0.1.0"
