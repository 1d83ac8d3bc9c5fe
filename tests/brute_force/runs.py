import re
from datetime import datetime, timedelta
from fractions import Fraction
from operator import itemgetter

from tests.brute_force.common import (
    FAILED,
    decode,
    get_nested,
    entries,
    max_row_by_key,
    group_by,
    drop_nulls,
    reach,
    texts,
    resolve_relative_path,
)
from tests.brute_force.pages import extract_errors, is_rejected, packaged_text


def shown_time(millis):
    timestamp = datetime(1970, 1, 1) + timedelta(milliseconds=millis or 0)
    return f"{timestamp:%Y-%m-%d %H:%M:%S}" if millis else "N/A"


def format_duration(start_ms, end_ms):
    if not start_ms or not end_ms:
        return "N/A"
    seconds = Fraction(end_ms - start_ms, 1000)
    if seconds < 60:
        return f"{round(seconds)}s"
    amount, unit = (seconds / 60, "m") if seconds < 3600 else (seconds / 3600, "h")
    return f"{float(round(amount, 1)):.1f}{unit}"


def recent_runs(t):
    for job_id, runs in group_by(t.runs(), lambda run: run["job_id"]).items():
        runs.sort(
            key=lambda r: (r["start_time"] is not None, r["start_time"], r["run_id"]),
            reverse=True,
        )
        for rank, run in enumerate(runs[:5], 1):
            states = [
                "N/A" if run[c] is None else run[c]
                for c in ("life_cycle_state", "result_state")
            ]
            times = run["start_time"], run["end_time"]
            yield job_id, rank, run["run_id"], *states, *map(
                shown_time, times
            ), format_duration(*times)


def failure_report(t):
    exports = max_row_by_key(t.notebook_exports, ["run_id", "task_key"], ["export_id"])
    for job in t.workspace_assets:
        name_match = re.fullmatch(
            "field-(?:demos|bundle)_(.+)", job["asset_name"] or ""
        )
        run = (
            t.latest_run(job["asset_id"])
            if name_match and job["kind"] == "job"
            else None
        )
        for idx, task in enumerate(drop_nulls(run and run["tasks"])):
            if task["result_state"] not in FAILED:
                continue
            source, message, trace = "none", None, None
            export = (
                exports.get((run["run_id"], task["task_key"]), {})
                if task["task_key"] is not None
                else {}
            )
            if task["error"] or task["error_trace"]:
                source = "api"
                message = task["error"]
                trace = task["error_trace"]
            elif errors := extract_errors(decode(export.get("html"))):
                source = "notebook"
                message = f"{errors[0][1]}: {errors[0][2]}"
                trace = errors[0][3]
            if trace and len(trace) > 2000:
                trace = trace[:2000] + "\n... (truncated)"
            task_context = (
                job["asset_id"],
                name_match[1],
                run["run_id"],
                idx,
                task["task_key"],
                task["notebook_path"],
            )
            yield *task_context, source, message, trace


def blocked_tasks(t):
    for run in t.runs():
        tasks = {
            task["task_key"]: task
            for task in drop_nulls(run["tasks"])
            if task["task_key"] is not None
        }
        dependencies = {
            key: [k for k in task["depends_on"] or [] if k in tasks]
            for key, task in tasks.items()
        }
        for key in tasks:
            upstream = reach(dependencies, key).items()
            blockers = [
                (depth, k)
                for k, depth in upstream
                if k != key and tasks[k]["result_state"] in FAILED
            ]
            if blockers:
                yield run["run_id"], key, len(blockers), *min(blockers)


def commits_behind_head(t):
    used_commits = {
        task["used_commit"]
        for snapshot in t.job_runs
        for task in drop_nulls(snapshot["tasks"])
    }
    for repo, rows in group_by(
        t.repo_commits, lambda commit: commit["repo_id"]
    ).items():
        commits = {row["commit_sha"]: row for row in rows}
        parents = {
            sha: [p for p in row["parents"] or [] if p in commits]
            for sha, row in commits.items()
        }
        head = max((row["committed_at"], sha) for sha, row in commits.items())[1]
        distance_from_head = reach(parents, head) | {head: 0}
        for sha in used_commits & set(commits):
            missing_commits = set(distance_from_head) - set(reach(parents, sha)) - {sha}
            changed_files = {
                path
                for missing_sha in missing_commits
                for path in drop_nulls(commits[missing_sha]["changed_files"])
            }
            yield sha, repo, head, distance_from_head.get(sha), len(
                missing_commits
            ), len(changed_files)


def build_manifest_entry(demo, entry, run, repo):
    path = entry["clean"]
    if entry["pre_run"]:
        if not run or run["result_state"] != "SUCCESS":
            return "run_not_ok", None, None
        for task in drop_nulls(run["tasks"]):
            if task["notebook_path"] is not None and task["notebook_path"].endswith(
                path
            ):
                return "ok", task["task_key"], path + ".html"
        return "no_task", None, None
    repo_object = repo.get(
        resolve_relative_path([], f"{demo['demo_path']}/{entry['path']}".split("/"))
    )
    extension = repo_object and {
        "NOTEBOOK": ".html",
        "DIRECTORY": ".zip",
        "FILE": "",
    }.get(repo_object["object_type"])
    if extension is None:
        return "unsupported" if repo_object else "missing", None, None
    return "ok", None, path + extension


def package_manifest(t):
    repo = t.store("repo")
    for demo in [demo for demo in t.demo_catalog if demo["bundle"]]:
        run = t.test_run(demo)
        for idx, entry in enumerate(entries(demo)):
            yield demo["demo_name"], idx, entry["clean"], *build_manifest_entry(
                demo, entry, run, repo
            )


def release_all_demos(t):
    pages_by_demo = group_by(t.readable_pages(), lambda page: page[0]["demo_name"])
    for repo, demos in group_by(
        [d for d in t.demo_catalog if d["bundle"]], lambda d: d["repo_id"]
    ).items():
        results = {}
        for demo in demos:
            run = t.test_run(demo) or {}
            outcome = "succeeded" if run.get("result_state") == "SUCCESS" else "failed"
            pre_run_entries = entries(demo, "pre_run")
            results[demo["demo_name"]] = (
                (outcome, run.get("run_id")) if pre_run_entries else ("skipped", None)
            )
        outcomes = [outcome for outcome, _ in results.values()]
        counts = [
            outcomes.count(outcome) for outcome in ("succeeded", "failed", "skipped")
        ]
        is_packaged = "failed" not in outcomes
        for name, (outcome, run_id) in results.items():
            candidates = [
                (e, m)
                for e, m in pages_by_demo[name]
                if is_packaged and e["run_id"] in (None, run_id)
            ]
            released_paths = {
                e["notebook_path"] for e, model in candidates if not is_rejected(model)
            }
            rejected_paths = {
                e["notebook_path"] for e, _ in candidates
            } - released_paths
            yield name, repo, outcome, run_id, *counts, is_packaged, len(
                released_paths
            ), len(rejected_paths)


def package_page(exports):
    export = max_row_by_key(exports, [], ["exported_at", "export_id"]).get(())
    if not export or not (model := decode(export["html"])):
        return (
            "unreadable" if export else "missing",
            export and export["export_id"],
            None,
        )
    if is_rejected(model):
        return "rejected", export["export_id"], None
    return "ok", export["export_id"], "\n".join(map(packaged_text, texts(model)))


def package_stored_file(row):
    if not row or row["object_type"] == "DIRECTORY":
        return "ok" if row else "missing", row and row["file_id"], None
    return (
        "unreadable" if row["content"] is None else "ok",
        row["file_id"],
        row["content"],
    )


def package_bundles(t):
    repo = t.store("repo")
    setup_path = "_resources/00-global-setup-v2"
    manifest = {row[:2]: row for row in package_manifest(t)}
    outcomes = {row[0]: row[2:4] for row in release_all_demos(t)}
    exports = group_by(
        t.notebook_exports, itemgetter("demo_name", "notebook_path", "run_id")
    )
    for demo in t.demo_catalog:
        name, artifacts = demo["demo_name"], {}
        outcome, run_id = outcomes.get(name, ("failed", None))
        if outcome == "failed":
            continue
        for idx, entry in reversed(list(enumerate(entries(demo)))):
            path, status, task_key = manifest[name, idx][2:5]
            repo_object = repo.get(
                resolve_relative_path(
                    [], f"{demo['demo_path']}/{entry['path']}".split("/")
                )
            )
            if status != "ok":
                artifact = status, None, None
            elif entry["pre_run"]:
                run_exports = exports[name, path, run_id]
                artifact = package_page(
                    [
                        e
                        for e in run_exports
                        if task_key is not None and e["task_key"] == task_key
                    ]
                )
            elif repo_object["object_type"] == "NOTEBOOK":
                artifact = package_page(exports[name, path, None])
            else:
                artifact = package_stored_file(repo_object)
            is_page = (
                entry["pre_run"] or get_nested(repo_object, "object_type") == "NOTEBOOK"
            )
            artifacts["entry", path] = (
                *artifact,
                is_page and "00-global-setup-v2" in (artifact[2] or ""),
            )
        if any(artifact[3] for artifact in artifacts.values()):
            repo_demo_names = [
                d["demo_name"]
                for d in t.demo_catalog
                if d["repo_id"] == demo["repo_id"]
            ]
            status, source_id, _ = package_page(
                [
                    e
                    for demo_name in repo_demo_names
                    for e in exports[demo_name, setup_path, None]
                ]
            )
            artifacts["setup", setup_path] = (
                status.replace("rejected", "ok"),
                source_id,
                None,
            )
        for dashboard_id in drop_nulls(
            [dashboard["id"] for dashboard in drop_nulls(demo["dashboards"])]
        ):
            path = f"_resources/dashboards/{dashboard_id}.lvdash.json"
            repo_object = repo.get(f"{demo['demo_path']}/{path}")
            is_file = get_nested(repo_object, "object_type") == "FILE"
            artifacts["dashboard", path] = package_stored_file(
                repo_object if is_file else None
            )
        is_complete = all(artifact[0] == "ok" for artifact in artifacts.values())
        yield from (
            (name, *key, *artifact[:3], is_complete)
            for key, artifact in artifacts.items()
        )
