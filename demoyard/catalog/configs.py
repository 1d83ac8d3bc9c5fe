"""Parse, validate and upsert bundle configs, the notebooks that define demos."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    exists,
    expr,
    isnull,
    parse_json,
    regexp_replace,
    split,
    struct,
    substring_index,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from demoyard.functions import ColumnOrName
from demoyard.functions.arrays import let
from demoyard.functions.json_values import (
    elements,
    is_absent,
    is_true,
    json_string,
    get_member,
    members,
    parse_strict,
    value_at,
)
from demoyard.functions.text import replace_matches
from demoyard.operators.latest import keep_max_by_key
from demoyard.operators.lookup import lookup_join
from demoyard.operators.projection import compute_once
from demoyard.sources.output import JobOutput
from demoyard.sources.scratch import materialize
from demoyard.sources.stored import StoredTable
from demoyard.sources.stores import filter_store_objects
from demoyard.sources.tables import read_table, read_tables

CONFIG_PATH = "/_resources/bundle_config"

# Required keys for a config and for each of its notebook entries.
DEMO_KEYS = ("name", "category", "title", "description")
NOTEBOOK_KEYS = ("path", "title", "description", "pre_run", "publish_on_website")

DESCRIPTIVE_COLUMNS = ("demo_path", "category", "title", "description")


def config_to_json(content: ColumnOrName) -> Column:
    """Convert Python-style config text to JSON.

    Removes comment lines and empty lines, lowercases `True` and `False`, and converts
    triple-quoted text to JSON strings.
    """
    lines = F.filter(
        split(content, "\n"), lambda line: (line != "") & ~line.startswith("#")
    )
    text = array_join(lines, "\n")
    for word in ("True", "False"):
        text = regexp_replace(text, rf"{word}(?<=[:*\s]{word})", word.lower())
    return let(
        text,
        lambda config_text: replace_matches(
            config_text, '(?s)"""(.*?)"""', json_string
        ),
    )


def _is_missing_any_key(value: Column, keys: tuple[str, ...]) -> Column:
    return reduce(or_, [isnull(value_at(value, f"$.{key}")) for key in keys])


def read_configs(files: DataFrame) -> DataFrame:
    """Return every repository config with its validation `status` and, if valid, its fields.

    The `config` column holds the full object as JSON text.
    """
    config_files = filter_store_objects(files, "repo", "NOTEBOOK").where(
        col("file_path").endswith(CONFIG_PATH)
    )
    parsed = compute_once(config_files, config=parse_strict(config_to_json("content")))
    config = col("config")
    notebooks = F.filter(
        elements(config, "$.notebooks"), lambda entry: ~is_absent(entry)
    )
    has_incomplete_entry = exists(
        notebooks, lambda entry: _is_missing_any_key(entry, NOTEBOOK_KEYS)
    )
    status = (
        when(isnull(members(config)), "bad_json")
        .when(
            _is_missing_any_key(config, DEMO_KEYS) | has_incomplete_entry, "missing_key"
        )
        .when(is_true(get_member(config, "bundle")), "ok")
        .otherwise("skipped")
    )
    is_valid = expr("status IN ('ok', 'skipped')")
    config_fields = {
        "demo_name": value_at(config, "$.name"),
        **{key: value_at(config, f"$.{key}") for key in DEMO_KEYS[1:]},
        "notebook_count": zeroifnull(array_size(notebooks)),
        "config": to_json(config),
    }
    return compute_once(parsed, status=status).select(
        expr(f"left(file_path, length(file_path) - {len(CONFIG_PATH)}) AS demo_path"),
        "status",
        *[when(is_valid, value).alias(name) for name, value in config_fields.items()],
        "file_path",
        "file_id",
        "modified_at",
    )


def scan_bundle_configs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find, parse and validate all bundle configs in the repositories.

    Writes `accepted_configs` and `rejected_configs`. The latter holds the path and rejection
    reason for each config that is not a JSON object or is missing a required key.
    """
    configs = materialize(read_configs(read_table(spark, data_dir, "stored_files")))
    rejected = configs.where("status IN ('bad_json', 'missing_key')")
    JobOutput(spark, output_dir).publish_all(
        accepted_configs=configs.where("status = 'ok'").drop("status"),
        rejected_configs=rejected.selectExpr("file_path", "status AS reason"),
    )
    return configs.drop("config", "file_path", "file_id", "modified_at")


def _build_upsert_rows(
    incoming: DataFrame, existing: DataFrame, schema: StructType
) -> DataFrame:
    """Build catalog rows from incoming configs, keeping existing values for unspecified fields.

    A new demo inherits the repository of the demos in its top-level folder, if it is unambiguous.
    """
    top_folder = substring_index("demo_path", "/", 1)
    folder_repos = existing.groupBy(top_folder.alias("top_folder")).agg(
        expr("IF(min(repo_id) = max(repo_id), min(repo_id), NULL) AS folder_repo")
    )
    incoming = lookup_join(
        incoming.withColumn("top_folder", top_folder), folder_repos, ["top_folder"]
    )
    previous_rows = existing.select("demo_name", struct("*").alias("before"))
    merged = compute_once(
        incoming.join(previous_rows, "demo_name", "left"), stated=parse_json("config")
    )

    def resolve_column(name: str) -> Column:
        if name in ("demo_name", *DESCRIPTIVE_COLUMNS):
            return col(name)
        config_value = value_at(
            "stated", f"$.{name}", schema[name].dataType.simpleString()
        )
        fallback_columns = ["folder_repo"] if name == "repo_id" else []
        return coalesce(config_value, f"before.{name}", *fallback_columns).alias(name)

    return merged.select(*map(resolve_column, schema.names))


def merge_configs(catalog_table: StoredTable, configs: DataFrame) -> DataFrame:
    """Upsert accepted configs into the catalog table and return the `action` for each demo.

    Deduplicates configs by demo name, keeping the most recently modified. Demos are never deleted.
    """
    existing = catalog_table.read()
    accepted = configs.where("status = 'ok'")
    incoming = materialize(
        keep_max_by_key(accepted, ["demo_name"], ["modified_at", "file_id"])
    )
    catalog_table.upsert(
        _build_upsert_rows(incoming, existing, existing.schema), ["demo_name"]
    )
    old_rows = existing.select("demo_name", struct(*DESCRIPTIVE_COLUMNS).alias("old"))
    new_rows = incoming.select("demo_name", struct(*DESCRIPTIVE_COLUMNS).alias("new"))
    return old_rows.join(new_rows, "demo_name", "full").selectExpr(
        "demo_name",
        """CASE WHEN old IS NULL THEN 'create'
                WHEN new IS NULL THEN 'keep'
                ELSE 'update' END AS action""",
        *[f"coalesce(new, old).{name} AS {name}" for name in DESCRIPTIVE_COLUMNS],
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan the bundle configs and upsert them into the catalog by demo name.

    The `demo_catalog` output is initialized from the input table, and the upsert is idempotent.
    `demos_without_repository` lists new demos whose repository can't be inferred from their
    config or folder and must be assigned manually.
    """
    files, catalog = read_tables(spark, data_dir, "stored_files", "demo_catalog")
    output = JobOutput(spark, output_dir)
    catalog_table = output.table("demo_catalog")
    catalog_table.create_if_absent(lambda: catalog)
    merged = merge_configs(catalog_table, read_configs(files))
    demos_without_repo = (
        catalog_table.read().where("repo_id IS NULL").select("demo_name", "demo_path")
    )
    output.publish("demos_without_repository", demos_without_repo)
    return merged
