"""Input table schemas and readers. Each table is a Parquet file or folder named `<table>.parquet`.

Explicit schemas avoid a schema inference job and let a stream start on an empty folder.
Timestamps have no time zone and are interpreted as UTC.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from demoyard.operators.sizing import spread
from demoyard.session import prepare_for_json

SCHEMAS = {
    "raw_campaigns": """
        campaign_id bigint, campaign_code string, campaign_name string, subject_line string,
        cost double, start_date date, end_date date""",
    "raw_customers": """
        record_id bigint, id string, first_name string, last_name string, email string,
        signup_date string, last_activity_date string, customer_segment string,
        lifetime_value string, exported_at timestamp_ntz""",
    "mail_events": """
        event_id bigint, campaign_id bigint, customer_id string, event_type string,
        event_ts timestamp_ntz, received_at timestamp_ntz""",
    "demo_catalog": """
        demo_name string, demo_path string, repo_id bigint, category string, title string,
        description string, bundle boolean, lifecycle string, former_names array<string>,
        custom_schema_supported boolean, default_catalog string, default_schema string,
        env_version int, create_cluster boolean, cluster_conf string,
        notebooks array<struct<
            path string, title string, pre_run boolean, publish_on_website boolean,
            add_cluster_setup_cell boolean, depends_on_previous boolean,
            parameters map<string,string>>>,
        data_folders array<struct<
            source_folder string, source_format string, target_table_name string,
            target_volume_folder string, target_format string>>,
        sql_queries array<array<string>>,
        workflows array<struct<id string, start_on_install boolean, definition string>>,
        dataflows array<struct<id string, name string, run_after_creation boolean>>,
        dashboards array<struct<id string, name string, room_id string>>,
        rooms array<struct<
            id string, display_name string, table_identifiers array<string>,
            curated_questions array<string>, instructions string,
            sql_instructions array<struct<title string, content string>>,
            function_names array<string>,
            benchmarks array<struct<question_text string, answer_text string>>>>""",
    "stored_files": """
        file_id bigint, store string, file_path string, object_type string, http_status int,
        modified_at timestamp_ntz, content string""",
    "repo_commits": """
        commit_sha string, repo_id bigint, parents array<string>, committed_at timestamp_ntz,
        changed_files array<string>""",
    "installs": """
        install_id bigint, requested_at timestamp_ntz, org_id string, workspace_url string,
        user_email string, demo_name string, current_folder string, install_path string,
        target_catalog string, target_schema string, cloud string, serverless boolean,
        use_current_cluster boolean, warehouse_name string,
        created array<struct<kind string, id string, uid string>>""",
    "workspace_assets": """
        asset_id bigint, org_id string, kind string, asset_name string, asset_state string,
        cluster_source string, custom_tags map<string,string>""",
    "job_runs": """
        poll_id bigint, run_id bigint, job_id bigint, polled_at timestamp_ntz,
        life_cycle_state string, result_state string, state_message string,
        start_time bigint, end_time bigint,
        tasks array<struct<
            task_key string, result_state string, notebook_path string, used_commit string,
            depends_on array<string>, duration_ms bigint, error string, error_trace string>>""",
    "notebook_exports": """
        export_id bigint, demo_name string, notebook_path string, run_id bigint,
        task_key string, exported_at timestamp_ntz, html string""",
    "release_events": """
        event_id bigint, repo_id bigint, release_id string, demo_name string,
        event_ts timestamp_ntz, received_at timestamp_ntz, kind string, status string,
        error_summary string, description string, branch string, files_changed array<string>,
        fix_result string""",
    "usage_hits": "hit_id bigint, hit_ts timestamp_ntz, received_at timestamp_ntz, url string",
    "install_callers": "install_id bigint, cluster_id string",
    "stored_blobs": """
        blob_id bigint, store string, file_path string, http_status int, content_base64 string""",
}

TABLES_WITH_JSON = ("demo_catalog", "stored_files", "notebook_exports")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if name in TABLES_WITH_JSON:
        prepare_for_json(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the notebook exports, repartitioned so that decoding uses every core."""
    return spread(read_table(spark, data_dir, "notebook_exports"), "export_id")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path but accepts a glob matching only it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def arrives_in_order(
    spark: SparkSession, data_dir: str, name: str, column: str
) -> bool:
    """Return whether `column` is non-decreasing across files in streaming order (oldest first)."""
    file_ranges = (
        read_table(spark, data_dir, name)
        .groupBy(
            "_metadata.file_path",
            col("_metadata.file_modification_time").alias("modified"),
        )
        .agg(F.min(column).alias("low"), F.max(column).alias("high"))
    )
    # Files with the same modification time may arrive in any order, so assume the worst case.
    previous_max = expr("lag(high) OVER (ORDER BY modified, high DESC, low DESC)")
    return (
        file_ranges.withColumn("before", previous_max).where("before > low").isEmpty()
    )
