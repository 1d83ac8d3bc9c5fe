"""Table pipelines in which each table declares its upstream dependencies."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame

from demoyard.errors import InvalidSpec
from demoyard.plans.concurrency import run_concurrently
from demoyard.sources.schemas import Schema, TableSpec


@dataclass(frozen=True)
class Step:
    """One pipeline table. `build` receives a DataFrame for each source or table in `inputs`."""

    table: TableSpec
    inputs: Sequence[str]
    build: Callable[..., DataFrame] = lambda df: df

    def needs(self) -> set[str]:
        """Return the step's dependencies: its inputs and the tables its foreign keys reference."""
        return {*self.inputs, *(key.parent for key in self.table.foreign_keys)}


@dataclass(frozen=True)
class TablePipeline:
    """A group of related steps, declared in any order."""

    steps: Sequence[Step]
    run_after_creation: bool = True


def build_tables(
    schema: Schema, steps: Sequence[Step], sources: Mapping[str, DataFrame]
) -> None:
    """Replace every table, in dependency order. Independent tables are built concurrently."""

    def build_table(step: Step) -> None:
        inputs = [
            sources[name] if name in sources else schema.table(name)
            for name in step.inputs
        ]
        schema.replace_table(step.table, step.build(*inputs))

    levels = _group_by_dependency_level(steps, set(sources))
    schema.ensure()
    for level in levels:
        run_concurrently(schema.spark, [partial(build_table, step) for step in level])


def run_full_refresh(
    schema: Schema, pipelines: Sequence[TablePipeline], sources: Mapping[str, DataFrame]
) -> None:
    """Drop the build schema and rebuild the pipelines that have `run_after_creation` set.

    No output from earlier builds is read, so an interrupted refresh is safe to rerun.
    """
    steps = [
        step
        for pipeline in pipelines
        if pipeline.run_after_creation
        for step in pipeline.steps
    ]
    _group_by_dependency_level(steps, set(sources))
    schema.drop()
    build_tables(schema, steps, sources)


def _group_by_dependency_level(
    steps: Sequence[Step], sources: set[str]
) -> list[list[Step]]:
    """Topologically sort steps into levels. Raise `InvalidSpec` on unknown or cyclic dependencies."""
    steps_by_name = {step.table.name: step for step in steps}
    unknown = (
        {name for step in steps for name in step.needs()} - sources - set(steps_by_name)
    )
    if unknown:
        raise InvalidSpec(f"no source or table is named {', '.join(sorted(unknown))}")
    sorter = TopologicalSorter(
        {name: step.needs() - sources for name, step in steps_by_name.items()}
    )
    try:
        sorter.prepare()
    except CycleError as error:
        raise InvalidSpec(f"tables depend on each other: {error.args[1]}") from error
    levels = []
    while sorter.is_active():
        ready = sorter.get_ready()
        levels.append([steps_by_name[name] for name in ready])
        sorter.done(*ready)
    return levels
