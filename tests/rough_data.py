"""Fuzzed copy of the sample tables. All text is synthetic test data.

Only the guaranteed table constraints are preserved: some columns are non-nullable, and the first
column is either unique or repeated only in exact duplicate rows.
"""

import random

from demoyard.sources.tables import SCHEMAS
from tests.support import (
    COLUMN_DEFAULTS,
    page,
    wrap_model_in_html,
    read_rows,
    write_tables,
)

NON_NULLABLE_COLUMNS = {"file_path", "demo_name", "kind", "job_id"}
TABLES_WITH_DUPLICATES = (
    "raw_campaigns",
    "mail_events",
    "release_events",
    "usage_hits",
)

# Simulate data skew: in each of these columns, about a third of the rows share one hot key.
SKEWED_COLUMNS = {
    "mail_events": ["campaign_id", "customer_id"],
    "raw_customers": ["id"],
    "installs": ["org_id", "demo_name"],
    "release_events": ["repo_id", "release_id", "demo_name"],
    "job_runs": ["job_id"],
}

CELLS = [
    "%md-sandbox%md ####### deep\r\n text # mid  \n\n  ## next\n#",
    '%md [a]($./x/../y) [b](/$./z) [c]($/top) [d]() [e](#x) <a href="$../../up">f</a> [g](pic.png)',
    '%run "./with space" $catalog=main  $db=old',
    "%run ../shared/./setup\nprint(1)",
    "%run ./intro",
    "#  UNCOMMENT_FOR_DEMO x\n--\nUNCOMMENT_FOR_DEMO demos__build "
    + "../../_resources/00-global-setup-v2",
    "%run ./00-global-setup",
    "#DEMOS__delete_THIS_cell #Hide_This_Code",
    '<img  width="1px"\nsrc="https://stats.example.test/collect?x=1" />'
    + '<img width="1px" src="a.png">',
    '<img width="1px" src="https://track.example.test/v1/analytics?a=$1">',
    "<a demo-repo-id='r\"1' href='/#workspace/old-1/x'> old-1 "
    + '<a demo-room-id="x" href="/rooms/">',
    'catalog = "main_build"; main__build. main.x Volumes/main__build 100% + 🚀 \u2028 \\ $1',
    {
        "state": "error",
        "errorSummary": "x ÄßError:  \n first \r\nsecond",
        "error": "\x1b[1;31mred\x1b[K",
    },
    {"state": "error", "errorSummary": "Error: bare 12", "command": "é" * 600},
    {"state": "error", "errorSummary": "", "error": "t" * 2100, "command": None},
    {"state": "error", "errorSummary": "Command skipped", "error": "x"},
    {"state": "error", "errorSummary": "KeyError:  "},
    {
        "command": "display_automl__link()",
        "results": {
            "type": "listResults",
            "data": [{"data": "Data exploration notebook"}, 3],
        },
    },
    {
        "command": "display_automl_x_link",
        "results": {"data": [{"data": [1]}, {"data": "a"}, {"data": ""}]},
    },
    {
        "command": "display_automl_x_link",
        "results": {"type": "html", "data": "Data exploration notebook"},
    },
    {
        "position": 0.5,
        "results": {"type": "table", "data": [[]]},
        "extra": {"a": [None, 2**70]},
    },
]
MALFORMED_PAGES = [
    page(),
    wrap_model_in_html("[]"),
    wrap_model_in_html('{"commands": [1]}'),
    wrap_model_in_html('{"commands": {}}'),
    wrap_model_in_html('{"commands": []} trailing'),
    wrap_model_in_html(
        '{"commands": [{"command": "a+b 5% %zz é", "command": "last %41"}]}'
    ),
    wrap_model_in_html(""),
    "__NOTEBOOK_MODEL = 'never closed",
    "__NOTEBOOK_MODEL = '*'",
]
SPEND_LINES = [
    'a,CMP-100,2025-01-05,1.5,"quoted ""twice"", with comma"',
    'b,CMP-100,,,""',
    " c , CMP-100 ,2025-01-05,-2,back\\slash",
    "#d,CMP-100,2025-01-05,3.00,hash",
    "e,CMP-100,2025-1-5,1.00,short date",
    "f,CMP-100,2025-02-30,1.00,no such day",
    'g,CMP-100,2025-01-05,"1,000",comma in amount',
    "h,CMP-100,2025-01-05,99999999999.00,too large",
    ",,,,",
    ",,,,,",
    "   ",
    "",
]
FEEDBACK_LINES = [
    '{"feedback_id": "a", "campaign_code": "CMP-100", "rating": 4, "device": {}}',
    '{"feedback_id": "a", "campaign_code": "CMP-100", "rating": 4, "device": null, "x": 1}',
    '{"feedback_id": 7}',
    '{"rating": "4"}',
    '{"rating": 4.5}',
    '{"rating": true}',
    '{"rating": 3000000000}',
    '{"device": "phone"}',
    '{"device": {"os": 1}}',
    "{'rating': 4}",
    '{"rating": 4} trailing',
    '[{"rating": 4}]',
    "null",
    "{}",
    " ",
]
CONFIG = '"name": "made-up", "category": "c", "title": "is True", "description": """a "b"\\\n#x\nc"""'
CONFIGS = [
    f'# note\n{{{CONFIG}, "bundle":True}}',
    f'{{{CONFIG}, "bundle": "true", "notebooks": null}}',
    f'{{{CONFIG}, "bundle": True, "notebooks": [{{"path": "p"}}]}}',
    f"{{{CONFIG},}}",
    f"{{{CONFIG}}}\n  # indented note",
    '{"name": null}',
    "[]",
]
REPLACEMENT_VALUES = {
    "path": [
        "../a",
        "../../a/b/_resources/x",
        "../..",
        "a/../b.py",
        "a//b",
        "/a",
        "index",
        "a",
        "a/b é*~",
    ],
    "cluster_conf": [
        '{"autoscale": {}, "env_vars": {}, "log_conf": "{}", '
        + '"init_scripts": [{"z": 1.0, "a": "é"}]}',
        '{"spark_version": {"a": {"b": {}}}, "custom_tags": [ 1, null ], "idle_minutes": {}}',
        '{"spark_conf": {"spark.cluster.profile": "singleNode"}, "num_workers": {"a": 1}}',
        '{"driver_node_type_id": null}',
        '{"driver_node_type_id": {"AWS": 1}, "node_type_id": {"AWS": "x"}}',
        "[1]",
        "{} {}",
    ],
    "definition": [
        '{"settings": {"name": "n {{X}}",'
        + ' "tasks": [3, {"libraries": [{"pypi": {"package": "p"}}, 1]}],'
        + ' "job_clusters": ["x", {"new_cluster": "{}"}, {"new_cluster": {"autoscale": {}}}]}}',
        '{"settings": []}',
    ],
    "target_schema": ["a$1\\b", "x-y"],
    "default_schema": ["a.b+", "x"],
    "install_path": ["./", "./a/", "/", "//"],
    "user_email": ["nobody", "a@b@staff.example.test", "zoë🚀@example.test"],
    "source_format": ["csv.bak", "CSV"],
    "signup_date": ["2025-1-5", " 2024-02-29 ", "2025-02-29", "2025-01-05 10:00"],
    "lifetime_value": ["1e3", "-0.5", ".5", "5.", "+1", " 7 "],
    "url": [
        "x?event=VIEW&demo_name=a+b%2B%&org_id=1&notebook=%C3%A9#event=LIST",
        "x?event=&event=VIEW&category=a=b",
        "x?xevent=VIEW&event=LIST&category=a?b",
    ],
    "sql_queries": [
        [
            ["{{ A }}{{}}{{A}}{{A}}", "{{CATALOG\n}} {{DYNAMIC_1}} {{CURRENT_USER}}}"],
            None,
            [],
        ]
    ],
}


def _fuzz_value(value, field_name, rng, required=False):
    if field_name in REPLACEMENT_VALUES and rng.random() < 0.15:
        return rng.choice(REPLACEMENT_VALUES[field_name])
    if not required and rng.random() < 0.04:
        return "" if isinstance(value, str) and rng.random() < 0.4 else None
    if isinstance(value, dict):
        return {key: _fuzz_value(item, key, rng) for key, item in value.items()}
    if isinstance(value, list) and value and isinstance(value[0], tuple):
        return [(key, _fuzz_value(item, None, rng)) for key, item in value]
    if isinstance(value, list):
        items = value + value[:1] if rng.random() < 0.05 else value
        return [_fuzz_value(item, None, rng) for item in items]
    return value


def _fuzz_rows(table_name, rows, rng):
    key_column = next(iter(rows[0]))
    rows = list({row[key_column]: row for row in rows}.values())
    required_columns = {
        key_column,
        *NON_NULLABLE_COLUMNS,
        *COLUMN_DEFAULTS.get(table_name, ()),
    } - {"http_status"}
    if table_name == "job_runs":
        required_columns.add("run_id")
    hot_keys = {
        column: rows[0][column] for column in SKEWED_COLUMNS.get(table_name, ())
    }
    fuzzed_rows = [
        {
            column: _fuzz_value(value, column, rng, column in required_columns)
            for column, value in row.items()
        }
        | {column: value for column, value in hot_keys.items() if rng.random() < 1 / 3}
        for row in rows
    ]
    if table_name in TABLES_WITH_DUPLICATES:
        fuzzed_rows += rng.sample(fuzzed_rows, len(fuzzed_rows) // 20) + fuzzed_rows[
            :1
        ] * (len(fuzzed_rows) // 3)
    rng.shuffle(fuzzed_rows)
    return fuzzed_rows


def _add_edge_case_rows(tables, rng):
    for export in rng.sample(
        tables["notebook_exports"], len(tables["notebook_exports"]) // 5
    ):
        export["html"] = page(
            *rng.sample(CELLS, 4), environmentMetadata={"client": "0007"}
        )
    for export, html in zip(tables["notebook_exports"], MALFORMED_PAGES * 2):
        export["html"] = html
    for install, requested_name in zip(
        tables["installs"], ["", "a", "-", "/", "team-", "%", "_"]
    ):
        install["demo_name"] = requested_name
    for install in tables["installs"][::3]:
        install["created"] = [
            *(install["created"] or []),
            {"kind": "repo", "id": 'r"1', "uid": "//new"},
        ]
    for poll in tables["job_runs"][::7]:
        tasks = [task for task in poll["tasks"] or [] if task]
        for task in tasks[:1]:
            task["depends_on"] = [tasks[-1]["task_key"], task["task_key"], "unknown"]
    for commit in tables["repo_commits"][::9]:
        repo_shas = [
            c["commit_sha"]
            for c in tables["repo_commits"]
            if c["repo_id"] == commit["repo_id"]
        ]
        commit["parents"] = [*(commit["parents"] or []), rng.choice(repo_shas)]
    files = [
        {
            "file_path": "marketing/spend/_odd é:[1]~41%.csv",
            "content": "\r\n".join(["h", *SPEND_LINES]),
        },
        {"file_path": "marketing/spend/.csv", "content": "\n".join(["", *SPEND_LINES])},
        {
            "file_path": "marketing/feedback/.odd +.json",
            "content": "\r\n".join(FEEDBACK_LINES),
        },
        {
            "file_path": "marketing/feedback/marked.json",
            "content": "\ufeff" + FEEDBACK_LINES[0],
        },
        {"file_path": "top-level.txt", "content": "x"},
        {"file_path": "../../outside//x", "content": "x"},
    ] + [
        {
            "store": "repo",
            "object_type": "NOTEBOOK",
            "file_path": f"made-up/{n}/_resources/bundle_config",
            "content": content,
        }
        for n, content in enumerate(CONFIGS)
    ]
    tables["stored_files"] += [{"file_id": n, **row} for n, row in enumerate(files)]


def write_fuzzed_tables(source_dir, target_dir, seed):
    rng = random.Random(seed)
    tables = {
        name: _fuzz_rows(name, read_rows(source_dir, name), rng) for name in SCHEMAS
    }
    _add_edge_case_rows(tables, rng)
    return write_tables(target_dir, **tables)
