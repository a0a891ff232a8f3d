"""Structured Streaming forms of the page parse, the latest-version table, the
landing counts and the fact sync.

Landed responses arrive as Parquet files in a landing folder.  Stateless outputs
(parsed records, rejects) go to file sinks, which are exactly-once with their
checkpoints.  The fact sync merges each micro-batch into the bucketed targets.  The other
stateful outputs keep per-key maxima in streaming aggregations and append each micro-batch's
changed keys to a change table; the current state is the maximum per key over the changes.
Neither is changed by a replayed micro-batch.
"""

from feedmerge.streaming.pages import (
    landed_stream, parsed_records, rejected_responses, run_page_parse, run_latest_per_key, latest_from_changes,
    run_source_counts, counts_from_changes, run_fact_sync,
)

__all__ = [
    "landed_stream", "parsed_records", "rejected_responses", "run_page_parse", "run_latest_per_key",
    "latest_from_changes", "run_source_counts", "counts_from_changes", "run_fact_sync",
]
