"""Extract from the live API and sync in one run."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from feedmerge.plans.common import active_sources, entity_records, with_entities
from feedmerge.plans.sync import SyncRun
from feedmerge.sources import ENTITIES
from feedmerge.sources.api import land_links, land_scans, related_links
from feedmerge.sources.client import Client


def live_sync(run: SyncRun, base_url: str, client: Client = Client()) -> DataFrame:
    """Land what changed past the targets' marks, with stages and activities, and merge it.

    ``run`` says which targets to start from and which entities to load; its pages and links
    are replaced by the landed ones.  Every response is fetched once and kept under the run's
    folder.  Returns the counts per entity and active source.
    """
    scanned = [e for e in run.entities if e in ENTITIES]
    plan = with_entities(active_sources(run.tenants).select("source"), scanned)
    pages = land_scans(plan, base_url, f"{run.run_dir}/landing/pages", client, run.marks())
    found = entity_records(pages, [e for e in scanned if e in ("job_application", "candidate")])
    links = land_links(related_links(found), f"{run.run_dir}/landing/links", client)
    landed = replace(run, pages=pages, links=links, wait=True)
    landed.run()
    return landed.counts()


