"""Tables maintained incrementally by Structured Streaming.

Reports can arrive hours or days late and must still be counted, so no watermark is used to drop late data. Small
aggregates are kept in Spark's state store. State that grows with traffic is kept in Parquet tables partitioned by
day, and each batch reads and rewrites only the affected partitions.
"""
