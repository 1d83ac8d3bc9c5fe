import threading

import pytest

from demoyard.errors import InvalidSpec, KeyViolation, StatementFailed
from demoyard.plans import sql_batches
from demoyard.plans.sql_batches import iter_record_chunks, run_batches
from demoyard.plans.table_chain import TablePipeline, Step, run_full_refresh
from demoyard.sources.output import JobOutput
from demoyard.sources.schemas import TableSpec
from tests.support import to_sorted_tuples

NAMESPACE_TEMPLATE = "`{{CATALOG}}`.`{{SCHEMA}}`"


@pytest.fixture
def schema(spark, output_dir):
    return JobOutput(spark, output_dir).schema().ensure()


def create(table_name, query="SELECT 1 AS n"):
    return f"CREATE OR REPLACE TABLE {NAMESPACE_TEMPLATE}.{table_name} AS {query}"


def test_batches_run_in_order_and_are_idempotent(spark, schema, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "raw"))
    scan = f"read_files('{tmp_path}/raw', format => 'parquet', pathGlobFilter => '*.parquet')"
    batches = [
        [create("bronze", f"SELECT * FROM {scan}")],
        [create("gold", f"SELECT sum(id) AS total FROM {NAMESPACE_TEMPLATE}.bronze")],
        [f"ALTER TABLE {NAMESPACE_TEMPLATE}.gold SET TAGS ('tier' = 'gold')"],
    ]
    for _ in range(2):
        assert run_batches(spark, batches, schema.template_values()) == []
        assert to_sorted_tuples(schema.table("gold")) == [(3,)]
    assert ("tier", "gold") in to_sorted_tuples(
        spark.sql(f"SHOW TBLPROPERTIES {schema.sql_name('gold')}")
    )


def test_replace_table_allows_self_reference_and_preserves_data_on_failure(
    spark, schema
):
    batches = [
        [create("t")],
        [create("t", f"SELECT n + 1 AS n FROM {NAMESPACE_TEMPLATE}.t")],
    ]
    failing_batches = [
        [
            create(
                "t",
                f"SELECT int(raise_error(string(n))) AS n FROM {NAMESPACE_TEMPLATE}.t",
            )
        ]
    ]
    with pytest.raises(StatementFailed):
        run_batches(spark, batches + failing_batches, schema.template_values())
    assert to_sorted_tuples(schema.table("t")) == [(2,)]


def test_create_table_supports_column_definitions_and_primary_key(spark, schema):
    def create_gold_table(key_values):
        statement = f"""
            CREATE OR REPLACE TABLE {NAMESPACE_TEMPLATE}.gold (
                note STRING COMMENT 'as, it is (no) PRIMARY KEY',
                code DECIMAL(5, 0) COMMENT 'The key, as given' PRIMARY KEY
            ) TBLPROPERTIES (layer.checked = TRUE) COMMENT 'Known as gold'
            AS SELECT 'x' AS note, explode(array({key_values})) AS code;"""
        run_batches(spark, [[statement]], schema.template_values())

    create_gold_table("1, 2")
    with pytest.raises(KeyViolation, match="pk_code '3'"):
        create_gold_table("3, 3")
    assert to_sorted_tuples(schema.table("gold")) == [("x", 1), ("x", 2)]
    comments = [
        column.description
        for column in spark.catalog.listColumns(schema.sql_name("gold"))
    ]
    assert comments == ["as, it is (no) PRIMARY KEY", "The key, as given"]
    assert [
        t.name for t in spark.catalog.listTables(schema.name) if not t.isTemporary
    ] == ["gold"]


def test_literals_and_comments_are_not_parsed_as_sql(spark, schema):
    text = "see read_files('/raw', format => 'parquet') -- here"
    comments = "-- it's first\n/* a /* nested */ note */ "
    statement = comments + create("t", f'SELECT "{text}" AS `a;`;')
    run_batches(spark, [[statement]], schema.template_values())
    assert [row.asDict() for row in schema.table("t").collect()] == [{"a;": text}]


def test_read_files_accepts_reader_options_and_works_in_views(spark, schema, tmp_path):
    (tmp_path / "a.txt").write_text("1;x\n2;y")
    options = "sep => ';', format => 'csv', header => false, pathGlobFilter => '*.txt'"
    query = f"SELECT * FROM read_files('{tmp_path}', {options})"
    views = [
        f"CREATE OR REPLACE VIEW {NAMESPACE_TEMPLATE}.v AS {query}",
        f"CREATE TEMP VIEW scanned AS {query}",
    ]
    run_batches(
        spark, [[create("t", query), *views], views[:1]], schema.template_values()
    )
    for df in (schema.table("t"), schema.table("v"), spark.table("scanned")):
        assert to_sorted_tuples(df) == [(1, "x"), (2, "y")]


def test_table_level_and_foreign_key_constraints_are_enforced(spark, schema):
    def run_statements(*statements):
        run_batches(
            spark, [[statement] for statement in statements], schema.template_values()
        )

    child_ddl = f"""CREATE OR REPLACE TABLE {NAMESPACE_TEMPLATE}.child (
        a INT, `b c` INT REFERENCES {NAMESPACE_TEMPLATE}.parent (id), tags MAP<INT, INT>,
        CONSTRAINT child_pk PRIMARY KEY (a, `b c`) NOT ENFORCED) AS VALUES """
    run_statements(
        f"CREATE TABLE {NAMESPACE_TEMPLATE}.parent (id BIGINT, PRIMARY KEY (id)) AS VALUES (1), (2)",
        child_ddl + "(1, 1, NULL), (1, 2, NULL)",
        f"ALTER TABLE {NAMESPACE_TEMPLATE}.child ADD CONSTRAINT fk FOREIGN KEY (a) REFERENCES parent;",
    )
    for violating_statement in (
        child_ddl + "(1, 3, NULL)",
        child_ddl + "(1, 1, NULL), (1, 1, NULL)",
        f"ALTER TABLE {NAMESPACE_TEMPLATE}.child ADD PRIMARY KEY (a)",
    ):
        with pytest.raises(KeyViolation):
            run_statements(violating_statement)
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {schema.sql_name('child')}").collect()
    )
    assert properties["primary_key"] == "a,b c" and properties[
        "foreign_key.a"
    ].endswith("parent.id")
    assert schema.table("child").count() == 2


def test_tag_name_error_is_downgraded_to_warning(spark, schema):
    batches = [["SELECT raise_error('bad TAG Name here')"], [create("after")]]
    (warning,) = run_batches(spark, batches, schema.template_values())
    assert "bad TAG Name here" in warning
    assert schema.has_table("after")


def test_non_tag_error_aborts_remaining_batches(spark, schema):
    batches = [
        ["SELECT 'tag name' FROM no_such_table", create("beside")],
        [create("after")],
    ]
    with pytest.raises(StatementFailed, match="no_such_table"):
        run_batches(spark, batches, schema.template_values())
    assert schema.has_table("beside") and not schema.has_table("after")


def test_unknown_placeholder_fails_before_any_statement_runs(spark, schema):
    with pytest.raises(InvalidSpec, match="OWNER"):
        run_batches(
            spark, [[create("first")], ["SELECT '{{OWNER}}'"]], schema.template_values()
        )
    assert not schema.has_table("first")


def test_five_statements_run_concurrently(spark, monkeypatch):
    barrier = threading.Barrier(5, timeout=20)
    thread_ids = set()

    def wait_at_barrier(*_):
        thread_ids.add(threading.get_ident())
        barrier.wait()

    monkeypatch.setattr(sql_batches, "run_statement", wait_at_barrier)
    run_batches(spark, [["statement"] * 10], {})
    assert len(thread_ids) == 5


def test_records_are_yielded_in_chunks(spark):
    assert list(iter_record_chunks(spark.range(3), 2)) == [
        [{"id": 0}, {"id": 1}],
        [{"id": 2}],
    ]
    with pytest.raises(ValueError, match="distinct"):
        iter_record_chunks(spark.range(1).select("id", "id"))


def test_full_refresh_rebuilds_only_flagged_pipelines_in_dependency_order(
    spark, schema
):
    schema.replace_table(TableSpec("left_over"), spark.range(1))
    gold = Step(
        TableSpec("gold"), ["bronze"], lambda df: df.selectExpr("count(*) AS n")
    )
    pipelines = [
        TablePipeline([gold, Step(TableSpec("bronze"), ["raw"])]),
        TablePipeline([Step(TableSpec("idle"), ["raw"])], run_after_creation=False),
    ]
    for row_count in (5, 2):
        run_full_refresh(schema, pipelines, {"raw": spark.range(row_count)})
        assert to_sorted_tuples(schema.table("gold")) == [(row_count,)]
    assert not schema.has_table("left_over") and not schema.has_table("idle")


def test_failed_refresh_can_be_retried(spark, schema):
    bronze = Step(TableSpec("bronze"), ["raw"])
    sources = {"raw": spark.range(2)}
    with pytest.raises(ZeroDivisionError):
        run_full_refresh(
            schema,
            [
                TablePipeline(
                    [bronze, Step(TableSpec("gold"), ["bronze"], lambda _: 1 / 0)]
                )
            ],
            sources,
        )
    run_full_refresh(
        schema, [TablePipeline([bronze, Step(TableSpec("gold"), ["bronze"])])], sources
    )
    assert schema.table("gold").count() == 2


@pytest.mark.parametrize("needs", ["nowhere", "itself"])
def test_pipeline_with_missing_or_circular_dependency_drops_no_tables(
    spark, schema, needs
):
    schema.replace_table(TableSpec("kept"), spark.range(1))
    with pytest.raises(InvalidSpec):
        run_full_refresh(
            schema, [TablePipeline([Step(TableSpec("itself"), [needs])])], {}
        )
    assert schema.has_table("kept")
