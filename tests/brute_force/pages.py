import re

from tests.brute_force.common import (
    MODEL_PATTERN,
    decode,
    get_nested,
    entries,
    coalesce,
    max_row_by_key,
    group_by,
    reach,
    texts,
    resolve_relative_path,
)

TRACKER_URL_PATTERN = r'(?:https://track\.example\.test/v1/analytics|https://stats\.example\.test/collect)[^"]*'


def notebook_cells(t):
    for export in t.notebook_exports:
        model = decode(export["html"])
        export_id = export["export_id"]
        if not model or not model["commands"]:
            error_status = (
                "bad_model"
                if MODEL_PATTERN.search(export["html"] or "")
                else "no_model"
            )
            yield export_id, (
                "empty" if model else error_status
            ), None, None, None, None, None
            continue
        for idx, (cell, text) in enumerate(zip(model["commands"], texts(model))):
            position = float(cell["position"]) if "position" in cell else None
            yield export_id, "ok", idx, text, position, cell.get("state"), get_nested(
                cell, "results", "type"
            )


def extract_errors(model):
    errors = []
    for idx, cell in enumerate(model["commands"] if model else []):
        summary = cell.get("errorSummary") or ""
        trace = cell.get("error")
        if (
            cell.get("state") == "error"
            and (summary or trace)
            and summary != "Command skipped"
        ):
            match = re.search(r"(\w+Error|\w+Exception):(?a:\s)*(.+)", summary)
            error_type, message = (
                (match[1], match[2].strip())
                if match
                else ("Error", summary or "Unknown error")
            )
            trace = re.sub("\x1b\\[[0-9;]*m", "", trace) if trace else None
            errors.append(
                (
                    idx,
                    error_type,
                    message,
                    trace,
                    (cell.get("command") or "")[:500] or None,
                )
            )
    return errors


def cell_errors(t):
    for export, model in t.readable_pages():
        for error in extract_errors(model):
            yield export["export_id"], *error


def error_leaderboard(t):
    errors = [
        (error_type, re.sub("[0-9]+", "#", message), export)
        for export, model in t.readable_pages()
        if export["run_id"] is not None
        for _, error_type, message, _, _ in extract_errors(model)
    ]
    rows = []
    for signature, group in group_by(errors, lambda error: error[:2]).items():
        runs, demos, timestamps = (
            {e[2][c] for e in group} for c in ("run_id", "demo_name", "exported_at")
        )
        rows.append(
            (
                *signature,
                len(group),
                len(runs),
                len(demos),
                min(timestamps),
                max(timestamps),
            )
        )
    for rank, row in enumerate(
        sorted(rows, key=lambda r: (-r[4], -r[2], r[0], r[1])), 1
    ):
        yield *row, rank


def notebook_search(t):
    pages = t.readable_pages()
    for term in (
        "00-global-setup",
        "main__build",
        "main_build",
        "demos__build",
        "UNCOMMENT_FOR_DEMO",
    ):
        hits = [
            export for export, model in pages for text in texts(model) if term in text
        ]
        for demo, demo_hits in group_by(
            hits, lambda export: export["demo_name"]
        ).items():
            paths = {export["notebook_path"] for export in demo_hits}
            yield term, demo, len(demo_hits), len(
                {e["export_id"] for e in demo_hits}
            ), len(paths), min(paths)


def markdown_summary(t):
    for export, model in t.readable_pages():
        blocks = []
        for text in [text for text in texts(model) if text.startswith("%md")]:
            text = text.removeprefix("%md-sandbox").removeprefix("%md")
            for level in (5, 4, 3, 2, 1):
                text = re.sub(
                    rf"(?a)\s*#{{{level}}}\s*(.*)", rf"<h{level}>\1</h{level}>", text
                )
            blocks.append("<div>" + "<br/>".join(text.split("\n")) + "</div>")
        if blocks:
            yield export["export_id"], len(blocks), "".join(blocks)


def page_scrub(t):
    for export, model in t.readable_pages():
        scrubbed = [
            re.subn(
                rf'(?a)<img\s*width="1px"\s*src="{TRACKER_URL_PATTERN}"\s?/?>', "", x
            )
            for x in texts(model)
        ]
        html = export["html"].replace(
            '<meta name="robots" content="nofollow, noindex">', ""
        )
        html = re.sub(
            r"(?a)<script>\s?window\.__STATIC_SETTINGS__.*</script>", "", html
        )
        text = "\n".join(text for text, _ in scrubbed)
        yield export["export_id"], sum(
            count for _, count in scrubbed
        ), text, MODEL_PATTERN.sub("", html, count=1)


def blank_result_links(t):
    for export, model in t.readable_pages():
        for idx, (cell, text) in enumerate(zip(model["commands"], texts(model))):
            if re.search("display_automl_[a-zA-Z]*_link", text):
                results = get_nested(cell, "results", "data", kind=list) or []
                outputs = [
                    result["data"]
                    for result in results
                    if get_nested(result, "data", kind=str) is not None
                ]
                has_automl_links = any(
                    "Data exploration notebook" in output for output in outputs
                )
                if has_automl_links:
                    results = outputs = [
                        "Please run the notebook cells to get your AutoML links"
                    ]
                yield export["export_id"], idx, has_automl_links, len(results), (
                    "\n".join(outputs) if outputs else None
                )


def beside(notebook, relative_path):
    return resolve_relative_path(
        notebook.split("/")[:-1],
        [s for s in relative_path.split("/") if s not in ("", ".")],
    )


def relative_links(t):
    known_notebooks = {
        (export["demo_name"], export["notebook_path"]) for export in t.notebook_exports
    }
    for export, model in t.readable_pages():
        markdown = [text for text in texts(model) if text.startswith("%md")]
        hrefs = [
            md_href or html_href
            for cell in markdown
            for md_href, html_href in re.findall(
                r'\]\(([^)]+)\)|<a href="([^"]+)"', cell
            )
        ]
        for idx, href in enumerate(hrefs):
            link = (export["export_id"], idx, href)
            if "$" not in href:
                yield *link, (
                    "kept" if href.startswith(("#", "http")) else "unlinked"
                ), None, None
                continue
            marker = next(marker for marker in ("/$./", "$./", "$") if marker in href)
            path = href.replace(marker, "", 1).removeprefix("./")
            target = (
                path[1:]
                if path.startswith("/")
                else beside(export["notebook_path"], path)
            )
            yield *link, "internal", target + ".html", (
                export["demo_name"],
                target,
            ) in known_notebooks


def notebook_include_closure(t):
    pages = [
        {**e, "texts": texts(model)}
        for e, model in t.readable_pages()
        if e["run_id"] is None
    ]
    includes = {}
    for (demo, path), export in max_row_by_key(
        pages, ["demo_name", "notebook_path"], ["exported_at", "export_id"]
    ).items():
        run_args = [text[5:] for text in export["texts"] if text.startswith("%run ")]
        targets = [
            args.split('"')[1] if args.startswith('"') else re.split(r"(?a)\s", args)[0]
            for args in run_args
        ]
        includes[demo, path] = [(demo, beside(path, target)) for target in targets]
    for notebook in includes:
        for included, depth in reach(includes, notebook).items():
            yield *notebook, included[1], depth, included not in includes


def packaged_text(text):
    text = re.sub(r"(?a)[#-]{1,2}\s*UNCOMMENT_FOR_DEMO ?", "", text)
    text = text.replace("demos__build", "demos").replace("build-lab", "xxxx")
    return re.sub(
        r"(\.\./)*_resources/00-global-setup-v2", "./00-global-setup-v2", text
    )


def is_rejected(model):
    cleaned = "\n".join(map(packaged_text, texts(model)))
    return "00-global-setup" in cleaned and "00-global-setup-v2" not in cleaned


def package_notebooks(t):
    env_versions = {demo["demo_name"]: demo["env_version"] for demo in t.demo_catalog}
    for export, model in t.readable_pages():
        cleaned = [packaged_text(text) for text in texts(model)]
        needs_setup = any("00-global-setup-v2" in text for text in cleaned)
        if is_rejected(model):
            continue
        client = str(get_nested(model, "environmentMetadata", "client"))
        client_version = int(client) if re.fullmatch("[0-9]{1,9}", client) else 0
        version = max(
            client_version, coalesce(env_versions.get(export["demo_name"]), 2)
        )
        for idx, (cell, text) in enumerate(zip(model["commands"], cleaned)):
            rows = get_nested(cell, "results", "type") == "table" and get_nested(
                cell, "results", "data", kind=list
            )
            is_dry_run = (
                rows
                and rows[0]
                and str(rows[0][0]).startswith("This query is syntactically valid")
            )
            hide_code = (
                cell.get("hideCommandCode") is True or "#hide_this_code" in text.lower()
            )
            hide_result = (
                cell.get("hideCommandResult") is True
                or "%run " in text
                or bool(is_dry_run)
            )
            yield export[
                "export_id"
            ], idx, text, hide_code, hide_result, version, needs_setup


def build_minisite(t):
    latest_exports = max_row_by_key(
        t.notebook_exports, ["demo_name", "notebook_path"], ["exported_at", "export_id"]
    )
    files = {
        path: row
        for path, row in t.store("repo").items()
        if row["object_type"] == "FILE"
    }
    for demo in [demo for demo in t.demo_catalog if demo["bundle"]]:
        for path in {entry["clean"] for entry in entries(demo, "publish_on_website")}:
            cell_counts = (None, None)
            if path.endswith((".py", ".sql")):
                source = files.get(f"{demo['demo_path']}/{path}", {})
                kind, source_id, body = (
                    "code",
                    source.get("file_id"),
                    source.get("content"),
                )
            else:
                source = latest_exports.get((demo["demo_name"], path), {})
                kind, source_id, body = (
                    "notebook",
                    source.get("export_id"),
                    decode(source.get("html")),
                )
                if body:
                    cell_counts = (
                        sum(text.startswith("%md") for text in texts(body)),
                        sum(
                            "#demos__delete_this_cell" not in text.lower()
                            for text in texts(body)
                        ),
                    )
            status = "missing" if not source else "unreadable" if body is None else "ok"
            yield demo[
                "demo_name"
            ], path, f"{demo['demo_name']}/{path}.html", kind, source_id, status, *cell_counts
