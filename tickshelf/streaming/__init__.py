"""Table ingestion with Structured Streaming.

These streams have no watermark, because late rows must never be dropped. The stored tables
replace the state store: each commit reads only the range that it affects, so memory usage does
not grow over the lifetime of the stream.
"""
