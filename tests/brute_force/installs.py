import hashlib
import json
import re
from types import SimpleNamespace
from urllib.parse import urlencode

from demoyard.plain_sql import statement
from tests.brute_force.catalog import (
    defaults,
    install_rooms,
    merged,
    get_pypi_packages,
    get_workflow_elements,
)
from tests.brute_force.common import (
    Tables,
    compact,
    get_nested,
    entries,
    coalesce,
    max_row_by_key,
    group_by,
    try_parse_json,
    drop_nulls,
    texts,
    sort_dict_keys,
)
from tests.brute_force.pages import TRACKER_URL_PATTERN
from tests.support import run_sql

NODE_KEYS = ("node_type_id", "driver_node_type_id")
CLUSTER_ONLY_KEYS = (
    "new_cluster",
    "job_cluster_key",
    "existing_cluster_id",
    "libraries",
)
LINK_MARKERS = {
    "dashboard": "/sql/dashboardsv3/",
    "room": "/rooms/",
    "dataflow": "#joblist/dataflows/",
    "workflow": "#job/",
    "repo": "#workspace/",
}
NAMESPACE_TEMPLATES = [
    "{0}.{1}",
    'widgets.text("catalog", "{0}"',
    'widgets.text("schema", "{1}"',
    'widgets.text("db", "{1}"',
    "Volumes/{0}/{1}",
    'catalog = "{0}"',
    'db = "{1}"',
    'schema = "{1}"',
    "USE SCHEMA {1}",
    "USE CATALOG {0}",
    "CREATE CATALOG IF NOT EXISTS {0}",
    "CREATE SCHEMA IF NOT EXISTS {1}",
]


def resolve_namespaces(install):
    default = (install["default_catalog"] or "", install["default_schema"] or "")
    return default, (
        coalesce(install["target_catalog"], default[0]),
        coalesce(install["target_schema"], default[1]),
    )


def on_current_cluster(install):
    return (
        install["use_current_cluster"]
        or install["serverless"]
        or install["demo_name"].startswith("aibi")
    )


def rewritten(text, install):
    old, new = resolve_namespaces(install)
    for template in ('catalog = "{0}"', "{0}.{1}", "Volumes/{0}"):
        for build_catalog in ("main__build", "main_build"):
            text = text.replace(
                template.format(build_catalog, old[1]), template.format("main", old[1])
            )
    if install["custom_schema_supported"]:
        args_pattern = r"(?a)\$catalog=[0-9a-z_]*\s{1,3}\$(schema|db)=[0-9a-z_]*"
        text = re.sub(
            args_pattern, lambda match: f"$catalog={new[0]} ${match[1]}={new[1]}", text
        )
        for template in NAMESPACE_TEMPLATES:
            text = text.replace(template.format(*old), template.format(*new))
    return text


def install_code_files(t):
    repo_files = [
        file for file in t.store("repo").values() if file["object_type"] == "FILE"
    ]
    code_files = [
        file for file in repo_files if file["file_path"].endswith((".py", ".sql"))
    ]
    for install in t.known_installs():
        for file in code_files:
            if file["file_path"].startswith(install["demo_path"] + "/"):
                yield install["install_id"], file["file_path"], file[
                    "content"
                ] and rewritten(file["content"], install)


def created(install, kind, resource_id):
    resources = [
        entry for entry in drop_nulls(install["created"]) if entry["kind"] == kind
    ]
    return [
        e["uid"] for e in resources if e["id"] is not None and e["id"] == resource_id
    ]


def customize_dashboard(text, install, room):
    old, new = resolve_namespaces(install)
    text = re.sub(r"main__?build\.", "main.", re.sub("`?main__?build`", "main", text))
    if install["custom_schema_supported"]:
        namespace_pattern = r"`?{}`?\.`?{}`?".format(*map(re.escape, old))
        text = re.sub(namespace_pattern, lambda _: "`{}`.`{}`".format(*new), text)
    return (
        re.sub(r'"overrideId"\s*:\s*""', f'"overrideId": "{room}"', text, count=1)
        if room
        else text
    )


def install_dashboards(t):
    repo = t.store("repo")
    for install in t.known_installs():
        for idx, dashboard in enumerate(drop_nulls(install["dashboards"])):
            path = f"{install['demo_path']}/_resources/dashboards/{dashboard['id']}.lvdash.json"
            text = repo.get(path, {}).get("content")
            room = next(iter(created(install, "room", dashboard["room_id"])), None)
            name = dashboard["name"] and dashboard["name"].replace("/", "")
            yield install["install_id"], idx, name, room, text and customize_dashboard(
                text, install, room
            )


def template_values(install):
    email = install["user_email"]
    return {
        "TODAY": str(install["requested_at"].date()),
        "CURRENT_USER": email,
        "CURRENT_USER_NAME": re.sub("[^A-Za-z0-9]", "_", email.rsplit("@", 1)[0]),
        "DEMO_NAME": install["demo_name"],
        "DEMO_FOLDER": f"{install['current_folder']}/{install['demo_name']}",
        "CATALOG": coalesce(install["target_catalog"], install["default_catalog"]),
        "SCHEMA": coalesce(install["target_schema"], install["default_schema"]),
    }


def filled(text, values):
    return re.sub(
        r"\{\{(.*?)\}\}", lambda match: coalesce(values.get(match[1]), match[0]), text
    )


def unknown_keys(text, values):
    return sorted(
        key
        for key in set(re.findall(r"\{\{(.*?)\}\}", text))
        if values.get(key) is None
        and not key.startswith(("DYNAMIC", "SHARED_WAREHOUSE"))
        and "Drift_detection" not in key
    )


def render_templates(t):
    for install in t.known_installs():
        values = template_values(install)
        for batch_idx, batch in enumerate(drop_nulls(install["sql_queries"])):
            for query_idx, text in enumerate(drop_nulls(batch)):
                unknown = unknown_keys(text, values)
                result = (
                    (None, ",".join(unknown))
                    if unknown
                    else (filled(text, values), None)
                )
                yield install["install_id"], batch_idx, query_idx, *result


def expected_tracker_url(install, event, notebook):
    params = {
        "category": install["category"],
        "org_id": install["org_id"],
        "notebook": notebook,
    }
    params |= {"demo_name": install["demo_name"], "event": event}
    params |= {
        "path": f"/_demos/{install['category']}/{install['demo_name']}{notebook}",
        "version": 1,
    }
    if install["user_email"].endswith("@staff.example.test"):
        params["user_hash"] = hashlib.sha256(install["user_email"].encode()).hexdigest()
    return "https://track.example.test/v1/analytics?" + urlencode(params)


def tracker_urls(t):
    for install in t.known_installs():
        for event in [
            ("INSTALL", ""),
            *{("VIEW", "/" + entry["clean"]) for entry in entries(install)},
        ]:
            yield install["install_id"], *event, expected_tracker_url(install, *event)


def extract_links(model, install):
    links = []
    for text in texts(model):
        for kind, link_id, href in re.findall(
            r"""<a demo-(\w+)-id=("[^"]*"|'[^']*') href=("[^"]*"|'[^']*')""", text
        ):
            uid_match = kind in LINK_MARKERS and re.match(
                "[A-Za-z0-9_-]+", href.partition(LINK_MARKERS[kind])[2]
            )
            if uid_match:
                new_uid = coalesce(*created(install, kind, link_id[1:-1]))
                has_kind = any(
                    entry["kind"] == kind for entry in drop_nulls(install["created"])
                )
                status = (
                    "resolved"
                    if new_uid is not None
                    else "unmatched" if has_kind else "skipped"
                )
                new_uid = (
                    new_uid.removeprefix("/") if new_uid and kind == "repo" else new_uid
                )
                links.append((kind, link_id[1:-1], uid_match[0], new_uid, status))
    return links


def installed_pages(t):
    pages_by_demo = group_by(
        [p for p in t.readable_pages() if p[0]["run_id"] is None],
        lambda p: p[0]["demo_name"],
    )
    return [
        (install, export, model)
        for install in t.known_installs()
        for export, model in pages_by_demo[install["demo_name"]]
    ]


def dynamic_links(t):
    for install, export, model in installed_pages(t):
        for idx, link in enumerate(extract_links(model, install)):
            yield install["install_id"], export["export_id"], idx, *link


def install_notebooks(t):
    for install, export, model in installed_pages(t):
        cells, path = texts(model), export["notebook_path"]
        if path in [
            e["clean"] for e in entries(install, "add_cluster_setup_cell")
        ] and not on_current_cluster(install):
            cells.insert(1, "%md\n### A cluster has been created for this demo")
        for _, _, old_uid, new_uid, status in extract_links(model, install):
            cells = [
                text.replace(old_uid, new_uid) if status == "resolved" else text
                for text in cells
            ]
        cells = [rewritten(text, install) for text in cells]
        tracking_pixel = f'<img width="1px" src="{expected_tracker_url(install, "VIEW", "/" + path)}"'
        for idx, text in enumerate(
            text for text in cells if "#demos__delete_this_cell" not in text.lower()
        ):
            yield install["install_id"], export["export_id"], idx, re.sub(
                f'<img width="1px" src="{TRACKER_URL_PATTERN}"', tracking_pixel, text
            )


def runs_on(install):
    if install["serverless"]:
        return "serverless"
    return "current_cluster" if on_current_cluster(install) else "job_cluster"


def get_dataflow_placeholders(install):
    return {
        f"DYNAMIC_SDP_ID_{entry['id']}": coalesce(
            *created(install, "dataflow", entry["id"])
        )
        for entry in drop_nulls(install["created"])
    }


def install_workflow_tasks(t):
    for install in t.known_installs():
        path_values = {"DEMO_FOLDER": template_values(install)["DEMO_FOLDER"]}
        for workflow_idx, task_idx, task in get_workflow_elements(install, "tasks"):
            path = get_nested(task, "notebook_task", "notebook_path")
            dataflow_id = get_nested(task, "dataflow_id")
            rendered = (
                path and filled(path, path_values),
                dataflow_id and filled(dataflow_id, get_dataflow_placeholders(install)),
            )
            yield install["install_id"], workflow_idx, task_idx, get_nested(
                task, "task_key"
            ), *rendered, runs_on(install)


def resolve_cloud(install):
    cloud_by_host = {
        "azurehosted.example": "AZURE",
        "gcp.hosted.example": "GCP",
        "hosted.example": "AWS",
    }
    url = (install["workspace_url"] or "").lower()
    detected_cloud = coalesce(
        *[cloud for host, cloud in cloud_by_host.items() if host in url]
    )
    return detected_cloud, install["cloud"] or detected_cloud or "AWS"


def install_cloud_nodes(t):
    for install in t.known_installs():
        (detected_cloud, cloud), conf = (
            resolve_cloud(install),
            get_nested(try_parse_json(install["cluster_conf"]), kind=dict) or {},
        )
        node_types = [get_nested(conf, key, cloud, kind=str) for key in NODE_KEYS]
        status = "cloud_missing" if None in node_types else "custom"
        status = status if NODE_KEYS[1] in conf else "default"
        yield install["install_id"], detected_cloud, cloud, status, *(
            node_types if status == "custom" else [None, None]
        )


def render_json(value, values, sort_in_lists=False):
    text = compact(sort_dict_keys(value, sort_in_lists))
    escaped = {
        key: v and json.dumps(v, ensure_ascii=False)[1:-1] for key, v in values.items()
    }
    return filled(text, escaped)


def build_cluster_config(t, install, cloud):
    overrides = get_nested(try_parse_json(install["cluster_conf"]), kind=dict) or {}
    cluster = merged(
        merged(defaults(t, "config"), defaults(t, f"config-{cloud}")), overrides
    )
    if get_nested(cluster, "spark_conf", "spark.cluster.profile") == "singleNode":
        cluster = {key: v for key, v in cluster.items() if key != "autoscale"} | {
            "num_workers": 0
        }
    for key in NODE_KEYS:
        if get_nested(cluster, key, kind=dict) and cloud in (
            node_type_by_cloud := cluster.pop(key)
        ):
            cluster[key] = node_type_by_cloud[cloud]
    return cluster | {"cluster_name": "demos-{{DEMO_NAME}}-{{CURRENT_USER_NAME}}"}


def install_cluster_definitions(t):
    for install in t.known_installs():
        if install["create_cluster"] is not False and not on_current_cluster(install):
            cluster = build_cluster_config(
                t, install, cloud := resolve_cloud(install)[1]
            )
            is_valid = cloud in ("AWS", "AZURE", "GCP") and "node_type_id" in cluster
            yield install["install_id"], cloud, (
                render_json(cluster, template_values(install)) if is_valid else None
            )


def customize_job(settings, compute_type, base):
    tasks = [task for task in settings.get("tasks", []) if isinstance(task, dict)]
    for config in tasks + settings.get("job_clusters", []):
        if get_nested(config, "new_cluster", kind=dict) is not None:
            config["new_cluster"] = merged(base, config["new_cluster"])
    for task in tasks:
        if compute_type == "current_cluster" and task.pop("job_cluster_key", None):
            task["existing_cluster_id"] = "{{DYNAMIC_CURRENT_CLUSTER_ID}}"
        if compute_type == "serverless" and get_pypi_packages(task):
            task["environment_key"] = task.get("task_key") and "env_" + task["task_key"]
            spec = {"client": "2", "dependencies": get_pypi_packages(task)}
            environment = {"environment_key": task["environment_key"], "spec": spec}
            settings.setdefault("environments", []).append(environment)
        for key in CLUSTER_ONLY_KEYS if compute_type == "serverless" else ():
            task.pop(key, None)
    return {
        k: v
        for k, v in settings.items()
        if k != "job_clusters" or compute_type == "job_cluster"
    }


def install_job_definitions(t):
    warehouse_rows = run_sql(statement("warehouse_pick"), t.folder).to_pylist()
    warehouse_ids = {
        row["install_id"]: row["warehouse_id"] and str(row["warehouse_id"])
        for row in warehouse_rows
    }
    caller_cluster_ids = {
        row["install_id"]: row["cluster_id"] for row in t.install_callers
    }
    for install in t.known_installs():
        base = merged(
            defaults(t, "job_config"),
            defaults(t, f"config-{resolve_cloud(install)[1]}"),
        )
        values = template_values(install) | get_dataflow_placeholders(install)
        values["SHARED_WAREHOUSE_ID"] = warehouse_ids[install["install_id"]]
        values["DYNAMIC_CURRENT_CLUSTER_ID"] = (
            caller_cluster_ids.get(install["install_id"]) or "local"
        )
        for idx, workflow in enumerate(drop_nulls(install["workflows"])):
            settings = get_nested(
                try_parse_json(workflow["definition"]), "settings", kind=dict
            )
            if settings is not None:
                job = customize_job(settings, runs_on(install), base)
                yield install["install_id"], idx, runs_on(install), render_json(
                    job, values, sort_in_lists=True
                )


def render_nested(value, values):
    """Recursively render every string in a nested value; raise KeyError on unknown placeholders."""
    if isinstance(value, dict):
        return {key: render_nested(item, values) for key, item in value.items()}
    if isinstance(value, list):
        return [render_nested(item, values) for item in value]
    if value and (unknown := unknown_keys(value, values)):
        raise KeyError(unknown)
    return value and filled(value, values)


def render_install_items(install):
    def build_room_payload(room):
        demo = {"demo_name": "", "rooms": [room]}
        return next(install_rooms(SimpleNamespace(demo_catalog=[demo])))[3]

    rooms = [
        room | {"id": None, "display_name": None}
        for room in drop_nulls(install["rooms"])
    ]
    dataflow_names = [dataflow["name"] for dataflow in drop_nulls(install["dataflows"])]
    items = []
    for kind, templates, to_payload in (
        ("room", rooms, build_room_payload),
        ("dataflow", dataflow_names, lambda name: name),
    ):
        for idx, template in enumerate(templates):
            try:
                items.append(
                    (
                        kind,
                        str(idx),
                        to_payload(render_nested(template, template_values(install))),
                    )
                )
            except KeyError:
                items.append((kind, str(idx), None))
    return items


def install_deliveries(t):
    calls = {
        c["install_id"]: c
        for c in run_sql(statement("install_demos"), t.folder).to_pylist()
    }
    resolved_tables = Tables(t.folder)
    used_folders = set()
    resolved_tables.installs = []
    for request in sorted(t.installs, key=lambda request: request["install_id"]):
        call = calls[request["install_id"]]
        name, folder, status = (
            call["resolved_name"],
            call["demo_folder"],
            call["status"],
        )
        if (request["org_id"], folder) in used_folders:
            status = "folder_exists"
        if status == "ok":
            used_folders.add((request["org_id"], folder))
            base = folder.removesuffix(f"/{name}")
            resolved_tables.installs.append(
                request | {"demo_name": name, "current_folder": base}
            )
        yield request["install_id"], status, "call", request["demo_name"], None

    def group_by_install(job):
        return group_by(job(resolved_tables), lambda row: row[0])

    cells = group_by(install_notebooks(resolved_tables), lambda row: row[:2])
    repo_exports = [
        export for export, _ in t.readable_pages() if export["run_id"] is None
    ]
    latest_exports = max_row_by_key(
        repo_exports, ["demo_name", "notebook_path"], ["exported_at", "export_id"]
    )
    code_files = group_by_install(install_code_files)
    clusters = group_by_install(install_cluster_definitions)
    dashboards = group_by_install(install_dashboards)
    workflows = group_by_install(install_job_definitions)
    for install in resolved_tables.known_installs():
        install_id, values, items = (
            install["install_id"],
            template_values(install),
            render_install_items(install),
        )
        folder, definitions = values["DEMO_FOLDER"], {
            row[1]: row[3] for row in workflows[install_id]
        }
        for path in {entry["clean"] for entry in entries(install)}:
            if export := latest_exports.get((install["demo_name"], path)):
                text = "\n".join(
                    row[3] for row in cells[install_id, export["export_id"]]
                )
                items.append(("notebook", f"{folder}/{path}", text))
        items += [
            ("file", folder + p.removeprefix(install["demo_path"]), c)
            for _, p, c in code_files[install_id]
        ]
        cluster_name = f"demos-{install['demo_name']}-{values['CURRENT_USER_NAME']}"
        items += [("cluster", cluster_name, row[2]) for row in clusters[install_id]]
        items += [("dashboard", str(row[1]), row[4]) for row in dashboards[install_id]]
        items += [
            ("job", str(idx), definitions.get(idx))
            for idx in range(len(drop_nulls(install["workflows"])))
        ]
        yield from ((install_id, "ok", *item) for item in items)
