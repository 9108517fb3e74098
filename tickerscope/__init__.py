"""tickerscope: Spark jobs for exchange ticker snapshots.

Decodes raw 24-hour ticker responses, keeps them as a snapshot history
partitioned by ``batch_id``, computes market KPIs and volume rankings per
snapshot, audits data quality and publishes results as tables, in batch or
with Structured Streaming.
"""

__all__ = ["schemas"]
