import json
import random
from datetime import timedelta
from pathlib import Path

from demoyard.runs import ancestry
from demoyard.runs.failures import blocked_tasks, failure_report
from demoyard.runs.status import job_status_list
from demoyard.sources.output import JobOutput
from tests.brute_force import runs as brute_force
from tests.brute_force.common import Tables
from tests.support import NOON, assert_same_rows, page, to_sorted_tuples


def generate_commit_history(rng, repo_id, size, anomaly_rate):
    """Generate commits on interleaved branches.

    `anomaly_rate` controls how often cycles, gaps and out-of-order timestamps are introduced.
    """
    commits = []
    for n in range(size):
        parents = [n - rng.randint(1, 4) for _ in range(rng.choice([1, 1, 2]))]
        if rng.random() < anomaly_rate:
            parents = rng.choice(
                [[], [rng.randrange(size)], [*parents, rng.randrange(size)]]
            )
        minute = rng.randrange(size) if rng.random() < anomaly_rate else n
        commits.append(
            {
                "commit_sha": f"{repo_id}-{n}",
                "repo_id": repo_id,
                "parents": [f"{repo_id}-{parent}" for parent in parents],
                "committed_at": NOON + timedelta(minutes=minute // 2),
                "changed_files": rng.choices(
                    [None, *map(str, range(size // 2))], k=rng.randint(0, 3)
                ),
            }
        )
    return commits


def assert_commits_match_brute_force(spark, tables, commits, used_commits):
    tasks = [{"used_commit": commit["commit_sha"]} for commit in used_commits]
    input_dir = tables(
        repo_commits=commits, job_runs=[{"run_id": 1, "job_id": 1, "tasks": tasks}]
    )
    result = to_sorted_tuples(ancestry.commits_behind_head(spark, input_dir))
    assert_same_rows(result, brute_force.commits_behind_head(Tables(input_dir)))


def test_commits_behind_head_handles_merges_gaps_and_cycles(spark, tables):
    rng = random.Random(4)
    cases = [
        (size, anomaly_rate)
        for size in (1, 15, 40, 70)
        for anomaly_rate in (0, 0.05, 0.2, 0.6)
    ]
    commits = [
        commit
        for n, case in enumerate(cases)
        for commit in generate_commit_history(rng, n, *case)
    ]
    used_commits = [commit for commit in commits if rng.random() < 0.8]
    assert_commits_match_brute_force(spark, tables, commits, used_commits)


def test_long_side_branch_with_tied_timestamps_avoids_row_explosion(
    spark, tables, monkeypatch
):
    def check_side_commits(*args):
        side_commits_df = original_side_commits(*args)
        assert side_commits_df.count() <= 10_000
        return side_commits_df

    original_side_commits = ancestry.side_commits
    rng = random.Random(5)
    monkeypatch.setattr(ancestry, "side_commits", check_side_commits)
    shas = [str(n) for n in rng.sample(range(13_000), 13_000)]
    main, side = ["head", *shas[:3000]], shas[3000:]
    parents = {
        sha: branch[n + 1 : n + 2]
        for branch in (main, side)
        for n, sha in enumerate(branch)
    }
    parents[main[100]].append(side[0])
    parents[side[5000]].append(main[1500])
    parents[side[-1]].append(main[2500])
    commits = [
        {
            "commit_sha": sha,
            "parents": parent_shas,
            "changed_files": [str(rng.randrange(5000))],
        }
        for sha, parent_shas in parents.items()
    ]
    assert_commits_match_brute_force(spark, tables, commits, rng.sample(commits, 60))


def test_failure_blocks_downstream_tasks_at_any_depth(spark, tables):
    tasks = [{"task_key": str(n), "depends_on": [str(n - 1)]} for n in range(3000)]
    tasks[0] |= {"result_state": "FAILED", "depends_on": ["2999"]}
    blocked_df = blocked_tasks(
        spark, tables(job_runs=[{"run_id": 1, "job_id": 1, "tasks": tasks}])
    )
    assert_same_rows(
        to_sorted_tuples(blocked_df), [(1, str(n), 1, n, "0") for n in range(1, 3000)]
    )


def test_status_list_supports_failed_only_filter(spark, data_dir, output_dir):
    failed_df = job_status_list(spark, data_dir, output_dir, failed_only=True)
    totals = JobOutput(spark, output_dir).read("job_status_totals").first()
    assert [row.verdict for row in failed_df.collect()] == ["failed"] * totals.failed
    assert (
        0
        < totals.failed
        < totals.succeeded + totals.failed + totals.running
        <= totals.jobs
    )


def test_failure_report_nests_all_cell_errors(spark, tables, output_dir):
    cells = [{"state": "error", "errorSummary": f"KeyError: {n}"} for n in range(2)]
    tasks = [{"task_key": key, "result_state": "FAILED"} for key in ("a", "b")]
    input_dir = tables(
        workspace_assets=[{"kind": "job", "asset_name": "field-bundle_one"}],
        job_runs=[{"run_id": 5, "job_id": 1, "tasks": tasks}],
        notebook_exports=[
            {"run_id": 5, "task_key": "a", "html": page(*cells)},
            {"run_id": 5, "task_key": "b", "html": "no model"},
        ],
    )
    failure_report(spark, input_dir, output_dir)
    (report_path,) = Path(output_dir, "failure_report").glob("*/*.json")
    first_task, second_task = json.loads(report_path.read_text())["failed_tasks"]
    assert [error["error_message"] for error in first_task["cell_errors"]] == ["0", "1"]
    assert (first_task["error_message"], second_task["error_source"]) == (
        "KeyError: 0",
        "none",
    )
