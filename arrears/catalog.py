"""The action catalog: codes, names, stages, costs, quotas and eligibility rules.

The catalog is a small fixed table. Its rows are read once to the driver to
name the per-action feature columns, so training and scoring panels always
have the same columns whatever actions occur in the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


# The catalog is expected to stay this small; reading more would mean a wrong table.
MAX_CATALOG_ROWS = 1000


@dataclass(frozen=True)
class CatalogAction:
    code: int
    action: str
    stage: str | None
    cost: float
    quota: int | None
    allowed_stages: tuple[str, ...]
    required_flag: str | None


def catalog_actions(catalog: DataFrame) -> list[CatalogAction]:
    """All catalog rows ordered by code, control code 0 included."""
    rows = catalog.orderBy("code").limit(MAX_CATALOG_ROWS + 1).collect()
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError("the action catalog has more rows than an action catalog can have")
    return [
        CatalogAction(
            code=int(r["code"]),
            action=r["action"],
            stage=r["stage"],
            cost=float(r["cost"]) if r["cost"] is not None else 0.0,
            quota=int(r["quota"]) if r["quota"] is not None else None,
            allowed_stages=tuple(r["allowed_stages"] or ()),
            required_flag=r["required_flag"],
        )
        for r in rows
    ]
