"""coldchain: refrigeration telemetry analytics on Spark.

Minute readings of supermarket refrigeration sites are loaded, validated and
rolled up into monthly energy KPIs, with reports on efficiency, temperature
compliance, defrost behaviour, anomalies and alarms. Every operation is a
DataFrame transformation; jobs in :mod:`coldchain.plans` wire them to tables.
"""

__version__ = "0.1.0"
