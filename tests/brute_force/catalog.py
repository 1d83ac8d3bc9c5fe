import json
import re

from tests.brute_force.common import (
    compact,
    get_nested,
    entries,
    max_row_by_key,
    try_parse_json,
    drop_nulls,
    sort_dict_keys,
)

METADATA_FIELDS = ("name", "category", "title", "description")


def parse_config(content):
    text = "\n".join(
        line for line in (content or "").split("\n") if line[:1] not in ("", "#")
    )
    text = re.sub(r"(?a)[:*\s](True|False)", lambda match: match[0].lower(), text)
    parts = re.split('(?s)"""(.*?)"""', text)
    config = try_parse_json(
        "".join(json.dumps(part) if i % 2 else part for i, part in enumerate(parts))
    )
    if not isinstance(config, dict):
        return "bad_json", None
    required_keys = ("path", "title", "description", "pre_run", "publish_on_website")
    values = [
        entry.get(key)
        for entry in drop_nulls(config.get("notebooks"))
        for key in required_keys
    ]
    if any(value is None for value in [*values, *map(config.get, METADATA_FIELDS)]):
        return "missing_key", None
    return "ok" if config.get("bundle") is True else "skipped", config


def load_bundle_configs(tables):
    return [
        (
            path.removesuffix("/_resources/bundle_config"),
            row,
            *parse_config(row["content"]),
        )
        for path, row in tables.store("repo").items()
        if row["object_type"] == "NOTEBOOK"
        and path.endswith("/_resources/bundle_config")
    ]


def scan_bundle_configs(tables):
    for path, _, status, config in load_bundle_configs(tables):
        metadata = (
            [
                *map(config.get, METADATA_FIELDS),
                len(drop_nulls(config.get("notebooks"))),
            ]
            if config
            else [None] * 5
        )
        yield path, status, *metadata


def catalog_upsert(tables):
    valid_configs = [
        {**row, **c, "demo_path": path}
        for path, row, status, c in load_bundle_configs(tables)
        if status == "ok"
    ]
    updates = {
        name: row
        for (name,), row in max_row_by_key(
            valid_configs, ["name"], ["modified_at", "file_id"]
        ).items()
    }
    existing = {demo["demo_name"]: demo for demo in tables.demo_catalog}
    for name, row in (existing | updates).items():
        action = (
            "keep"
            if name not in updates
            else "update" if name in existing else "create"
        )
        yield name, action, row["demo_path"], row["category"], row["title"], row[
            "description"
        ]


def bundle_job_tasks(tables):
    for demo in [demo for demo in tables.demo_catalog if demo["bundle"]]:
        name = demo["demo_name"]
        for i, entry in enumerate(entries(demo, "pre_run")):
            depends_on = (
                f"bundle_{name}_{i - 1}"
                if i and entry["depends_on_previous"] is not False
                else None
            )
            base_params = {"reset_all_data": "false"} | dict(entry["parameters"] or [])
            parameters = ",".join(
                f"{key}={base_params[key] or ''}" for key in sorted(base_params)
            )
            path = f"{demo['demo_path']}/{entry['path']}"
            yield name, i, f"bundle_{name}_{i}", path, depends_on, parameters


def merged(low, high):
    if isinstance(low, dict) and isinstance(high, dict):
        return low | {key: merged(low.get(key), value) for key, value in high.items()}
    return high


def flatten_config(config, path=()):
    flat = {}
    for key, value in config.items():
        if isinstance(value, dict) and value:
            flat |= flatten_config(value, (*path, key))
        else:
            flat["/".join((*path, key))] = (
                value if isinstance(value, str | None) else compact(value)
            )
    return flat


def defaults(tables, name):
    content = (
        tables.store("repo")
        .get(f"resources/default_cluster_{name}.json", {})
        .get("content")
    )
    return get_nested(try_parse_json(content), kind=dict) or {}


def cluster_config_merge(tables):
    for cloud in ("AWS", "AZURE", "GCP"):
        base_layers = {
            "default": defaults(tables, "config"),
            "cloud": defaults(tables, f"config-{cloud}"),
        }
        for demo in tables.demo_catalog:
            layers = {
                **base_layers,
                "demo": get_nested(try_parse_json(demo["cluster_conf"]), kind=dict)
                or {},
            }
            config = merged(merged(layers["default"], layers["cloud"]), layers["demo"])
            layer_by_setting = {
                setting: name
                for name, layer in layers.items()
                for setting in flatten_config(layer)
            }
            if (
                get_nested(config, "spark_conf", "spark.cluster.profile")
                == "singleNode"
            ):
                config.pop("autoscale", None)
                config["num_workers"], layer_by_setting["num_workers"] = 0, "demo"
            for setting, value in flatten_config(config).items():
                yield demo["demo_name"], cloud, setting, value, layer_by_setting[
                    setting
                ]


def build_test_cluster(tables, demo, user):
    cluster = {
        "num_workers": 3,
        "data_security_mode": "NONE",
        "runtime_engine": "STANDARD",
    }
    overrides = get_nested(try_parse_json(demo["cluster_conf"]), kind=dict) or {}
    cluster = merged(merged(cluster, defaults(tables, "config")), overrides) | {
        "single_user_name": user
    }
    excluded_keys = ["cluster_name", "idle_minutes"]
    if get_nested(cluster, "spark_conf", "spark.cluster.profile") == "singleNode":
        cluster["num_workers"], excluded_keys = 0, [*excluded_keys, "autoscale"]
    for key in ("node_type_id", "driver_node_type_id"):
        if "AWS" in (get_nested(cluster, key, kind=dict) or {}):
            cluster[key] = cluster[key]["AWS"]
    return sort_dict_keys(
        {k: v for k, v in cluster.items() if k not in excluded_keys}, False
    )


def bundle_job_definitions(tables):
    user = "tester@staff.example.test"
    cluster_ref = {"job_cluster_key": "field_demo_test"}
    task_lookup = {row[:2]: row[2:5] for row in bundle_job_tasks(tables)}
    for demo in [
        demo for demo in tables.demo_catalog if (demo["demo_name"], 0) in task_lookup
    ]:
        name, tasks = demo["demo_name"], []
        for i, entry in enumerate(entries(demo, "pre_run")):
            task_key, path, depends_on = task_lookup[name, i]
            base_params = {"reset_all_data": "false"} | {
                k: v or "" for k, v in entry["parameters"] or []
            }
            notebook = {
                "notebook_path": path,
                "base_parameters": base_params,
                "source": "GIT",
            }
            task = {
                "task_key": task_key,
                **cluster_ref,
                "timeout_seconds": 0,
                "notebook_task": notebook,
            }
            tasks.append(
                task
                | ({"depends_on": [{"task_key": depends_on}]} if depends_on else {})
            )
        job = {
            "name": f"field-demos_{name}",
            "format": "MULTI_TASK",
            "max_concurrent_runs": 1,
        }
        job |= {"timeout_seconds": 0, "run_as": {"user_name": user}, "tasks": tasks}
        job = sort_dict_keys(
            job | {"job_clusters": [{**cluster_ref, "new_cluster": "CLUSTER"}]}, True
        )
        cluster_json = compact(build_test_cluster(tables, demo, user)).replace(
            "{{DEMO_NAME}}", name
        )
        yield name, compact(job).replace('"CLUSTER"', cluster_json)


def get_workflow_elements(demo, name):
    return [
        (workflow_idx, element_idx, element)
        for workflow_idx, workflow in enumerate(drop_nulls(demo["workflows"]))
        for element_idx, element in enumerate(
            get_nested(
                try_parse_json(workflow["definition"]), "settings", name, kind=list
            )
            or []
        )
    ]


def job_cluster_defaults(tables):
    base_config = defaults(tables, "job_config")
    for demo in tables.demo_catalog:
        for workflow_idx, i, cluster in get_workflow_elements(demo, "job_clusters"):
            if (overrides := get_nested(cluster, "new_cluster", kind=dict)) is not None:
                for setting, value in flatten_config(
                    merged(base_config, overrides)
                ).items():
                    yield demo[
                        "demo_name"
                    ], workflow_idx, i, setting, value, setting not in flatten_config(
                        overrides
                    )


def get_pypi_packages(task):
    return drop_nulls(
        [
            get_nested(lib, "pypi", "package")
            for lib in get_nested(task, "libraries", kind=list) or []
        ]
    )


def serverless_environments(tables):
    for demo in tables.demo_catalog:
        for workflow_idx, i, task in get_workflow_elements(demo, "tasks"):
            if packages := get_pypi_packages(task):
                env_key = (
                    None if task.get("task_key") is None else "env_" + task["task_key"]
                )
                yield demo["demo_name"], workflow_idx, i, env_key, "2", packages


def assign_sequential_ids(prefix, items, fields):
    return [
        {"id": f"{prefix}{i:031}", **fields(item)}
        for i, item in enumerate(drop_nulls(items), 1)
    ]


def install_rooms(tables):
    for demo in tables.demo_catalog:
        for i, room in enumerate(drop_nulls(demo["rooms"])):
            instructions = {
                "text_instructions": assign_sequential_ids(
                    3, [room["instructions"] or None], lambda x: {"content": [x]}
                ),
                "example_question_sqls": assign_sequential_ids(
                    2,
                    room["sql_instructions"],
                    lambda x: {"question": [x["title"]], "sql": [x["content"]]},
                ),
                "sql_functions": assign_sequential_ids(
                    4, room["function_names"], lambda x: {"identifier": x}
                ),
            }
            questions = assign_sequential_ids(
                1, room["curated_questions"], lambda x: {"question": [x]}
            )
            source_tables = [
                {"identifier": name}
                for name in sorted(drop_nulls(room["table_identifiers"]))
            ]
            payload = {
                "version": 2,
                "config": {"sample_questions": questions},
                "data_sources": {"tables": source_tables},
                "instructions": {
                    key: section for key, section in instructions.items() if section
                },
            }
            if benchmarks := assign_sequential_ids(5, room["benchmarks"], benchmark):
                payload["benchmarks"] = {"questions": benchmarks}
            title = room["display_name"] and room["display_name"].replace("/", "-")
            yield demo["demo_name"], i, title, compact(payload)


def benchmark(item):
    return {
        "question": [item["question_text"]],
        "answer": [{"format": "SQL", "content": [item["answer_text"]]}],
    }
