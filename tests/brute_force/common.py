import base64
import json
import re
from collections import defaultdict
from urllib.parse import unquote

from tests.support import read_rows

FAILED = ("FAILED", "TIMEDOUT", "CANCELED")
MODEL_PATTERN = re.compile(r"(?<=__NOTEBOOK_MODEL = ')[^']*(?=')")


class Tables:
    """The input tables in a folder, lazily loaded as lists of dicts."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        setattr(self, name, read_rows(self.folder, name))
        return getattr(self, name)

    def store(self, store):
        return {
            row["file_path"]: row for row in self.stored_files if row["store"] == store
        }

    def known_installs(self):
        demos = {demo["demo_name"]: demo for demo in self.demo_catalog}
        return [
            {**demos[row["demo_name"]], **row}
            for row in self.installs
            if row["demo_name"] in demos
        ]

    def readable_pages(self):
        return [
            (export, model)
            for export in self.notebook_exports
            if (model := decode(export["html"]))
        ]

    def runs(self):
        return list(max_row_by_key(self.job_runs, ["run_id"], ["poll_id"]).values())

    def latest_run(self, job_id):
        job_runs = [run for run in self.runs() if run["job_id"] == job_id]
        return max_row_by_key(job_runs, [], ["start_time", "run_id"]).get(())

    def test_run(self, demo):
        job_name = "field-demos_" + demo["demo_name"]
        jobs = [
            a
            for a in self.workspace_assets
            if a["kind"] == "job" and a["asset_name"] == job_name
        ]
        return self.latest_run(min(job["asset_id"] for job in jobs)) if jobs else None


def drop_nulls(items):
    return [item for item in items or [] if item is not None]


def coalesce(*values):
    return next((value for value in values if value is not None), None)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def max_row_by_key(rows, keys, order_by):
    sorted_rows = sorted(
        rows, key=lambda row: [(row[c] is not None, row[c]) for c in order_by]
    )
    return {tuple(row[key] for key in keys): row for row in sorted_rows}


def try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def get_nested(value, *keys, kind=object):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, kind) else None


def compact(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def sort_dict_keys(value, recurse_into_lists):
    if isinstance(value, dict):
        return {
            key: sort_dict_keys(value[key], recurse_into_lists) for key in sorted(value)
        }
    if isinstance(value, list) and recurse_into_lists:
        return [sort_dict_keys(item, recurse_into_lists) for item in value]
    return value


def decode(html):
    try:
        model = json.loads(
            unquote(
                base64.b64decode(MODEL_PATTERN.search(html)[0], validate=True).decode()
            )
        )
    except (TypeError, ValueError):
        return None
    cells = get_nested(model, "commands", kind=list)
    return (
        model
        if cells is not None and all(isinstance(cell, dict) for cell in cells)
        else None
    )


def texts(model):
    return [cell.get("command") or "" for cell in model["commands"]]


def entries(demo, flag="path"):
    notebooks = [
        entry for entry in drop_nulls(demo["notebooks"]) if entry["path"] is not None
    ]
    return [
        {**entry, "clean": clean(entry["path"])}
        for entry in notebooks
        if flag == "path" or entry[flag]
    ]


def clean(path):
    parts = path.split("/")
    return "/".join(parts[max(2 * parts.count("..") - 1, 0) :])


def resolve_relative_path(base_parts, relative_parts):
    resolved = list(base_parts)
    for part in relative_parts:
        resolved = resolved[:-1] if part == ".." else [*resolved, part]
    return "/".join(resolved)


def reach(adjacency, start):
    """Return the minimum number of hops (at least one) from `start` to each reachable node."""
    depths, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            neighbour for node in frontier for neighbour in adjacency.get(node, [])
        } - set(depths)
        depths.update(dict.fromkeys(frontier, depth))
    return depths
