"""stormgauge: rainfall and flood-risk analytics for networks of weather stations, on Spark.

The package turns raw station readings into a clean hourly observation history, computes trailing
rainfall totals and weather features, grades flood risk on a five-level scale (fixed thresholds or a
random forest), keeps an alert log free of repeats, and reports current conditions, history,
statistics and data quality.  Every operator is a ``DataFrame -> DataFrame`` function; the jobs in
``stormgauge.plans`` read tables from a folder and compose them; ``stormgauge.streaming`` runs the
collection and alerting jobs as Structured Streaming queries.
"""

__all__ = ["scale", "schemas"]
