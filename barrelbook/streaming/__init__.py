"""Streaming jobs that ingest files as they arrive.

Each stream processes all available files and then stops; the next run resumes from its checkpoint.
Rows can arrive arbitrarily late and must still be processed, so no watermarks are used. Keys are
therefore deduplicated against the stored table rather than Spark's state store.
"""
