"""Execution of a demo's ordered batches of templated SQL."""

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from demoyard.errors import StatementFailed
from demoyard.functions.templates import render_statement
from demoyard.plans.concurrency import run_concurrently
from demoyard.plans.statements import run_statement

log = logging.getLogger(__name__)

MAX_CONCURRENT_STATEMENTS = 5

# A workspace may forbid the tags that a demo sets. The demo works without them.
IGNORABLE_ERROR = "tag name"


def run_batches(
    spark: SparkSession, batches: Sequence[Sequence[str]], values: Mapping[str, str]
) -> list[str]:
    """Run batches sequentially, with up to five concurrent statements per batch.

    All templates are rendered first, so an unknown key fails the run before anything has changed.
    Tag name errors are returned as warnings. Any other error is raised once its batch finishes,
    as `StatementFailed`, or as `KeyViolation` for a violated key constraint.
    """
    rendered_batches = [
        [render_statement(statement, values) for statement in batch]
        for batch in batches
    ]
    warnings = []
    for batch in rendered_batches:
        actions = [partial(_try_execute, spark, statement) for statement in batch]
        warnings += filter(
            None, run_concurrently(spark, actions, MAX_CONCURRENT_STATEMENTS)
        )
    return warnings


def _try_execute(spark: SparkSession, statement: str) -> str | None:
    try:
        run_statement(spark, statement)
    except PySparkException as error:
        # Strip the statement or plan that Spark appends, so only the error message is matched.
        reason = re.split(r"\n== SQL|;\n", str(error))[0].strip()
        if IGNORABLE_ERROR not in reason.lower():
            raise StatementFailed(f"{reason}\nin: {statement}") from error
        log.warning("going on after: %s", reason)
        return reason
    return None


def iter_record_chunks(df: DataFrame, size: int = 10_000) -> Iterator[list[dict]]:
    """Iterate over rows as dicts in chunks of `size`, fetching partition by partition."""
    if len(set(df.columns)) < len(df.columns):
        raise ValueError(f"records need distinct column names: {df.columns}")
    records = (
        row.asDict(recursive=True)
        for row in df.toLocalIterator(prefetchPartitions=True)
    )
    return iter(lambda: list(islice(records, size)), [])
