"""Upsert workspace assets by name into a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by, struct

from demoyard.sources.output import JobOutput
from demoyard.sources.scratch import materialize
from demoyard.sources.stored import StoredTable

# A new asset has no ID until the workspace assigns one, so the merge key also includes its name.
ASSET_IDENTITY_COLUMNS = ("asset_id", "org_id", "kind", "asset_name")


def get_asset_table(output: JobOutput, name: str, assets: DataFrame) -> StoredTable:
    """Return the asset table, seeding it from `assets` with a null `definition` if absent."""
    table = output.table(name)
    table.create_if_absent(
        lambda: assets.withColumn("definition", expr("string(NULL)"))
    )
    return table


def upsert_assets(
    target: StoredTable, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` (unique on `keys`) and return them with their `asset_id` and `action`.

    The matching asset with the lowest ID is updated: it keeps its ID and takes every non-null
    value from `updates`. Unmatched assets are inserted. Reruns match previously inserted rows,
    so they never create duplicates.
    """
    existing = target.read()
    deduplicated = existing.groupBy(*keys).agg(
        min_by(struct("*"), struct("asset_id")).alias("found")
    )
    joined = materialize(updates.join(deduplicated, list(keys), "left"))
    merge_exprs = [
        (
            f"coalesce({name}, found.{name}) AS {name}"
            if name in updates.columns
            else f"found.{name}"
        )
        for name in existing.columns
    ]
    target.upsert(joined.selectExpr(*merge_exprs), ASSET_IDENTITY_COLUMNS)
    return joined.selectExpr(
        *updates.columns,
        "found.asset_id",
        "IF(found IS NULL, 'create', 'update') AS action",
    )
