"""Time-partitioned tables and time-series jobs for PySpark.

``tickshelf.tables`` stores and maintains time series, ``tickshelf.operators`` transforms them,
``tickshelf.streaming`` handles streaming ingestion, and ``tickshelf.jobs`` combines these into
pipelines for broker market data and sensor telemetry.
"""
