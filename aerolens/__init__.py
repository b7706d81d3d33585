"""aerolens: air-quality time-series analytics and forecasting on Spark.

Raw pollutant and weather feeds (landed JSON responses and ingested readings) become a validated
hourly store keyed by station (``series_id``) and clock hour. On top of it the package computes US
air-quality indices and health categories, lag and rolling features, exploratory reports, MLlib
regression models with recursive multi-day forecasts and explanations, and rate-limited alerts, in
batch or with Structured Streaming.
"""

__version__ = "0.1.0"
