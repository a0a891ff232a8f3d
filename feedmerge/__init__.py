"""feedmerge: incremental, multi-tenant ingestion of paged JSON:API feeds on Spark.

Landed API responses are parsed once on the JVM (Spark's VARIANT type), flattened,
filtered against a per-source watermark, reduced to one version per key and upserted
into target tables keyed by ``(id, source)``.  Every transform is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, usable in
batch jobs and in Structured Streaming micro-batches.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
