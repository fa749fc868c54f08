"""Structured Streaming jobs over append-only file sources.

Each job stores its tables and checkpoint under ``output_dir``. When restarted with the same folder, it resumes
from the checkpoint with exactly-once semantics. Reports can arrive any time after an accident, so no job sets a
watermark or drops late data, and results are independent of arrival order and batch size.
"""
