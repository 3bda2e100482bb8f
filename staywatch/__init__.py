"""staywatch: user-activity analytics on Apache Spark.

Stay reports (``name,gender,stay``) arrive as exported text lines and as messages
on stay topics. The package parses them, totals time spent per user and segment,
reports heavy users in batch and as sliding-window alerts on Structured Streaming,
and keeps the message log itself in order: decoding, de-duplication, offsets,
retention, compaction and quality reports. Every operator is a DataFrame
transformation, so Catalyst plans and the cluster runs the work.
"""

__version__ = "0.1.0"
