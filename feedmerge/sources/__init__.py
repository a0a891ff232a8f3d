"""Inputs: landed tables, landed API responses, and the live API reader."""

from feedmerge.sources.tables import read_table, Landing
from feedmerge.sources.pages import (
    parse_responses, good_responses, explode_records, api_records,
    activity_records, stage_responses,
)
from feedmerge.sources.entities import ENTITIES, EntitySpec, FACT_ENTITIES, DIM_ENTITIES, entities_for

__all__ = [
    "read_table", "Landing", "parse_responses", "good_responses", "explode_records", "api_records",
    "activity_records", "stage_responses", "ENTITIES", "EntitySpec",
    "FACT_ENTITIES", "DIM_ENTITIES", "entities_for",
]
