"""Build Q&A room definitions and manage the placeholder tables needed to create rooms."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    flatten,
    lit,
    lpad,
    nullif,
    posexplode,
    sort_array,
    struct,
    transform,
)

from demoyard.functions.arrays import entries
from demoyard.functions.json_values import json_object, json_text
from demoyard.functions.text import concat_parts, non_empty, replace_each
from demoyard.install.context import (
    CATALOG_NAME,
    NAMESPACE_COLUMNS,
    SCHEMA_NAME,
    join_installs,
)
from demoyard.sources.schemas import quote_identifier
from demoyard.sources.tables import read_table, read_tables

# The leading digit of the IDs in each section of a room definition.
SECTION_DIGITS = {
    "questions": "1",
    "examples": "2",
    "texts": "3",
    "functions": "4",
    "benchmarks": "5",
}
ID_LENGTH = 32

# A room's text fields other than `instructions`: arrays of strings and arrays of string pairs.
TEXT_LIST_FIELDS = ("table_identifiers", "curated_questions", "function_names")
TEXT_PAIR_FIELDS = {
    "sql_instructions": ("title", "content"),
    "benchmarks": ("question_text", "answer_text"),
}

PLACEHOLDER_MARKER = "mock_table"


def _build_section(
    name: str, items: Column | str, build_fields: Callable[[Column], dict[str, Column]]
) -> Column:
    """Build a JSON array with one object per item, deriving each ID from its section and index."""

    def build_entry(item: Column, index: Column) -> Column:
        entry_id = concat_parts(
            SECTION_DIGITS[name], lpad((index + 1).cast("string"), ID_LENGTH - 1, "0")
        )
        return struct(
            entry_id.alias("id"),
            *[v.alias(key) for key, v in build_fields(item).items()],
        )

    return json_text(transform(entries(items), build_entry))


def room_texts(room: Column) -> Column:
    """Return an array of all text values used in a room's definition."""
    arrays = [room[name] for name in TEXT_LIST_FIELDS]
    arrays += [
        room[name][field]
        for name, fields in TEXT_PAIR_FIELDS.items()
        for field in fields
    ]
    return concat(*map(entries, [array(room["instructions"]), *arrays]))


def transform_room_texts(room: Column, rewrite: Callable[[Column], Column]) -> Column:
    """Return a room struct with `rewrite` applied to each of its `room_texts` values."""

    def transform_pairs(name: str) -> Column:
        fields = TEXT_PAIR_FIELDS[name]
        return transform(
            entries(room[name]),
            lambda pair: struct(*[rewrite(pair[f]).alias(f) for f in fields]),
        )

    return struct(
        rewrite(room["instructions"]).alias("instructions"),
        *[transform(room[name], rewrite).alias(name) for name in TEXT_LIST_FIELDS],
        *[transform_pairs(name).alias(name) for name in TEXT_PAIR_FIELDS],
    )


def room_payload(room: Column) -> Column:
    """Build a room's JSON definition, omitting empty optional sections."""

    def null_if_empty(section: Column) -> Column:
        return nullif(section, lit("[]"))

    def build_example(item: Column) -> dict[str, Column]:
        return {"question": array(item["title"]), "sql": array(item["content"])}

    def build_benchmark(item: Column) -> dict[str, Column]:
        answer = struct(
            lit("SQL").alias("format"), array(item["answer_text"]).alias("content")
        )
        return {"question": array(item["question_text"]), "answer": array(answer)}

    tables = transform(
        sort_array(entries(room["table_identifiers"])),
        lambda name: struct(name.alias("identifier")),
    )
    questions = _build_section(
        "questions", room["curated_questions"], lambda q: {"question": array(q)}
    )
    texts = _build_section(
        "texts", array(non_empty(room["instructions"])), lambda t: {"content": array(t)}
    )
    examples = _build_section("examples", room["sql_instructions"], build_example)
    functions = _build_section(
        "functions", room["function_names"], lambda name: {"identifier": name}
    )
    benchmarks = _build_section("benchmarks", room["benchmarks"], build_benchmark)
    return json_object(
        version=lit("2"),
        config=json_object(sample_questions=questions),
        data_sources=json_object(tables=json_text(tables)),
        instructions=json_object(
            text_instructions=null_if_empty(texts),
            example_question_sqls=null_if_empty(examples),
            sql_functions=null_if_empty(functions),
        ),
        benchmarks=nullif(json_object(questions=null_if_empty(benchmarks)), lit("{}")),
    )


def install_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the title and nested JSON definition for each room in every demo."""
    rooms = read_table(spark, data_dir, "demo_catalog").select(
        "demo_name", posexplode(entries("rooms")).alias("room_index", "room")
    )
    return rooms.select(
        "demo_name",
        "room_index",
        expr("replace(room.display_name, '/', '-') AS title"),
        room_payload(col("room")).alias("payload"),
    )


def placeholder_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which placeholder tables each workspace needs during room setup.

    A room can only reference existing tables, but is created before the demo's jobs populate them.
    Placeholders, including those from earlier installs, are dropped afterwards; real tables are kept.
    """
    installs, catalog, assets = read_tables(
        spark, data_dir, "installs", "demo_catalog", "workspace_assets"
    )
    identifiers = array_distinct(entries(flatten(entries("rooms.table_identifiers"))))
    referenced_tables = catalog.select(
        "demo_name", *NAMESPACE_COLUMNS, explode(identifiers).alias("identifier")
    )
    # A null template value makes the table name null, but only if the identifier contains its key.
    replacements = [
        (key, expr(f"IF(contains(identifier, '{key}'), {value}, '{key}')"))
        for key, value in (("{{CATALOG}}", CATALOG_NAME), ("{{SCHEMA}}", SCHEMA_NAME))
    ]
    required_tables = (
        join_installs(installs, referenced_tables)
        .withColumn("table_name", replace_each("identifier", replacements))
        .where("table_name IS NOT NULL")
        .groupBy("org_id", "table_name")
        .agg(expr("count(DISTINCT install_id) AS install_count"))
    )
    is_placeholder = f"map_contains_key(custom_tags, '{PLACEHOLDER_MARKER}') IS TRUE"
    existing_tables = (
        assets.where("kind = 'table'")
        .groupBy("org_id", col("asset_name").alias("table_name"))
        .agg(expr(f"min_by({is_placeholder}, asset_id) AS marked"))
    )
    return required_tables.join(
        existing_tables, ["org_id", "table_name"], "left"
    ).selectExpr(
        *required_tables.columns,
        "marked IS NULL AS create_placeholder",
        "marked IS NOT FALSE AS drop_after",
    )


def _sql_names(identifiers: Iterable[str]) -> list[str]:
    return sorted(
        {quote_identifier(*name.replace("`", "").split(".")) for name in identifiers}
    )


def create_placeholders(spark: SparkSession, identifiers: Iterable[str]) -> list[str]:
    """Create empty, marked placeholders for a room's missing tables and return their names."""
    missing = [
        name for name in _sql_names(identifiers) if not spark.catalog.tableExists(name)
    ]
    for name in missing:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (placeholder string) USING parquet "
            f"TBLPROPERTIES ('{PLACEHOLDER_MARKER}' = '1')"
        )
    return missing


def drop_placeholders(spark: SparkSession, identifiers: Iterable[str]) -> list[str]:
    """Drop only the room's tables that are marked as placeholders and return their names."""

    def is_placeholder(name: str) -> bool:
        return PLACEHOLDER_MARKER in dict(
            spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        )

    placeholders = [
        n
        for n in _sql_names(identifiers)
        if spark.catalog.tableExists(n) and is_placeholder(n)
    ]
    for name in placeholders:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return placeholders
