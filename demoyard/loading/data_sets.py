"""Bulk loading of the data sets declared by all demos."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    transform_values,
    when,
)

from demoyard.functions.json_values import members, parse_strict, value_at
from demoyard.functions.paths import dirname
from demoyard.functions.text import non_empty
from demoyard.loading.inventory import resolve_folder_routes
from demoyard.loading.landing import choose_sources
from demoyard.operators.lookup import lookup_join
from demoyard.operators.projection import compute_once
from demoyard.sources.output import JobOutput
from demoyard.sources.records import LINE_FORMATS, strip_byte_order_mark
from demoyard.sources.stores import with_content
from demoyard.sources.tables import read_tables

DATA_SET_KEYS = ["folder", "source_format"]

# Matches one CSV field and its leading comma. The field is double-quoted or contains no commas.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?![^,])|[^,]*)'


def _parse_csv_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, r'(?s)\A"(.*)"\z', 1), lit('""'), lit('"')
        )
        return when(field.rlike(r'(?s)\A".*"\z'), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(lit(","), line), lit(CSV_FIELD_PATTERN)), unquote
    )


def parse_untyped_records(files: DataFrame) -> DataFrame:
    """Parse the `content` of CSV and JSON files into one row per record, without a schema.

    `fields` maps CSV header names or JSON keys to string values. A line that doesn't match its
    header, or is not a JSON object, is stored in `bad_record` instead.
    """
    is_csv = expr("source_format = 'csv'")
    text = strip_byte_order_mark("content")
    split_files = compute_once(files, lines=split(text, r"\r?\n")).drop("content")
    lines = (
        compute_once(
            split_files, header=when(is_csv, _parse_csv_fields(get("lines", 0)))
        )
        .select("*", posexplode("lines").alias("number", "line"))
        .where("line <> '' AND (number > 0 OR header IS NULL)")
        .drop("lines")
    )
    lines = compute_once(lines, values=when(is_csv, _parse_csv_fields(col("line"))))
    matches_header = expr(
        "size(values) = size(header) AND size(array_distinct(header)) = size(header)"
    )
    fields = when(
        ~is_csv,
        transform_values(
            members(parse_strict("line")), lambda _, value: value_at(value)
        ),
    ).when(matches_header, map_from_arrays("header", transform("values", non_empty)))
    return compute_once(lines, fields=fields).selectExpr(
        *files.drop("content").columns,
        "fields",
        "IF(fields IS NULL, line, NULL) AS bad_record",
    )


def get_declared_data_sets(catalog: DataFrame) -> DataFrame:
    """Return the distinct CSV and JSON folders for which each demo declares a target."""
    return (
        resolve_folder_routes(catalog)
        .where(
            f"target IS NOT NULL AND folder IS NOT NULL AND source_format IN {LINE_FORMATS}"
        )
        .select("demo_name", *DATA_SET_KEYS)
        .distinct()
    )


def load_data_sets(
    declared_data_sets: DataFrame, files: DataFrame, output: JobOutput
) -> DataFrame:
    """Overwrite `data_set_records` with the declared folders' records and return their counts.

    Each file is read from the mirror or the origin, using the same rules as landing. Files that
    can't be fetched are counted in `failed_files`.
    """
    data_sets = declared_data_sets.groupBy(*DATA_SET_KEYS).agg(
        expr("count(*) AS demo_count")
    )
    extension = regexp_extract("file_path", r"\.(\w+)\z", 1)
    candidate_files = choose_sources(files).withColumns(
        {"folder": dirname("file_path"), "source_format": extension}
    )
    selected_files = with_content(
        lookup_join(candidate_files, data_sets, DATA_SET_KEYS, "left_semi"), files
    )
    failure_counts = (
        selected_files.where("source = 'error'")
        .groupBy(*DATA_SET_KEYS)
        .agg(expr("count(*) AS failed_files"))
    )
    record_counts = (
        output.publish(
            "data_set_records",
            parse_untyped_records(selected_files.drop("file_id", "source")),
        )
        .groupBy(*DATA_SET_KEYS)
        .agg(
            expr("count(*) - count(bad_record) AS row_count"),
            expr("count(bad_record) AS bad_count"),
        )
    )
    return (
        data_sets.join(record_counts, DATA_SET_KEYS, "left")
        .join(failure_counts, DATA_SET_KEYS, "left")
        .fillna(0)
    )


def load_demo_data_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV and JSON folders declared by any demo into one bronze table in a single pass.

    Loading each folder separately would run a Spark job for each of thousands of small folders and
    read shared folders once per demo. Overwrites `data_set_records` and returns per-folder counts.
    """
    catalog, files = read_tables(spark, data_dir, "demo_catalog", "stored_files")
    return load_data_sets(
        get_declared_data_sets(catalog), files, JobOutput(spark, output_dir)
    )
