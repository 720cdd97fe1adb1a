"""Streaming ingestion jobs.

Each job streams a dataset in place, splits every micro-batch of files into ``commits`` commits,
and stops once it has caught up. A rerun against the same database reads only new files. To run
continuously on a live source, pass the same sink and any streaming DataFrame to
``tickshelf.streaming.runner.start_ingest``.
"""
