"""The entities of the recruiting API, as data.

An entity is described by its class (DIM entities load in full, FACT entities
incrementally past a watermark), its endpoint, the related records requested with
it and the staging rules of its batches.  The nine entries below are the preset;
any JSON:API feed can be described the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class EntitySpec:
    name: str
    entity_class: str  # 'DIM' or 'FACT'
    endpoint: str
    include: str | None = None
    sort: str | None = None
    paged: bool = True
    target: str | None = None
    # Flattened paths added as '' when a source's whole batch lacks them.
    conform_paths: tuple[str, ...] = field(default_factory=tuple)
    # Flattened paths blanked to '' whenever a source's batch has them.
    blank_paths: tuple[str, ...] = field(default_factory=tuple)
    extra_params: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    @property
    def incremental(self) -> bool:
        return self.entity_class == "FACT"


ENTITIES: dict[str, EntitySpec] = {
    e.name: e
    for e in (
        EntitySpec("company", "DIM", "company", paged=False),
        EntitySpec("department", "DIM", "departments"),
        EntitySpec("location", "DIM", "locations"),
        EntitySpec("roles", "DIM", "roles"),
        EntitySpec(
            "users", "DIM", "users", include="department,location",
            conform_paths=("relationships.department.data.id",),
        ),
        EntitySpec("reject_reasons", "DIM", "reject-reasons"),
        EntitySpec(
            "job", "FACT", "jobs", include="department,location,role,user", sort="updated-at",
            target="current_jobs",
            conform_paths=(
                "relationships.location.data.id",
                "relationships.role.data.id",
                "links.careersite-job-internal-url",
                "relationships.department.data.id",
                "relationships.role.data",
                "relationships.role.data.type",
            ),
            extra_params=(("filter[status]", "all"), ("filter[feed]", "public,internal")),
        ),
        EntitySpec(
            "job_application", "FACT", "job-applications", include="candidate,job,stage,reject-reason",
            sort="updated-at", target="current_applications",
            conform_paths=("relationships.reject-reason.data.id",),
            blank_paths=("relationships.reject-reason.data.type",),
        ),
        EntitySpec(
            "candidate", "FACT", "candidates", include="activities", sort="updated-at",
            target="current_candidates",
            conform_paths=("relationships.user.data",),
        ),
    )
}

DIM_ENTITIES = tuple(n for n, e in ENTITIES.items() if e.entity_class == "DIM")
FACT_ENTITIES = tuple(n for n, e in ENTITIES.items() if e.entity_class == "FACT")

LOAD_TYPES = {"FULL": DIM_ENTITIES + FACT_ENTITIES, "DIM": DIM_ENTITIES, "FACT": FACT_ENTITIES}


def entities_for(load_type: str) -> tuple[str, ...]:
    """Entities of a load type: 'FULL' (all nine), 'DIM' or 'FACT'; anything else is an error."""
    try:
        return LOAD_TYPES[load_type]
    except KeyError:
        raise ValueError(f"unknown load type {load_type!r}; expected one of {sorted(LOAD_TYPES)}") from None
