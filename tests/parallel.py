"""Runs groups of test modules in separate processes.

Jobs on small inputs spend their time planning on one core, so the suite takes a fraction of the time this way.
"""

from __future__ import annotations

import json
import subprocess
import sys
import tempfile
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor, as_completed

import pytest

# Modules that share a process, in groups of similar length. The other modules of each folder form one more.
TEST_GROUPS = (
    {"test_live"},
    {
        "test_queries_without_sql",
        "test_monitoring",
        "test_messages",
        "test_ingestion",
        "test_evaluation",
    },
    {"test_training", "test_boosting", "test_forest", "test_scoring"},
    {"test_cli", "test_live_state", "test_shadow"},
)


class ReportWriter:
    """The plugin with which a child process hands its results to the parent."""

    def __init__(self, config: pytest.Config, path: str) -> None:
        self._config, self._path = config, path

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        data = self._config.hook.pytest_report_to_serializable(
            config=self._config, report=report
        )
        with open(self._path, "a") as lines:
            print(json.dumps(data), file=lines)


def run_in_groups(session: pytest.Session) -> bool:
    """Run the collected tests and report them as the session's own; False if they form a single group."""
    groups = defaultdict(list)
    for item in session.items:
        groups[
            item.path.parent, *(item.path.stem in names for names in TEST_GROUPS)
        ].append(item)
    if len(groups) < 2:
        return False
    with ThreadPoolExecutor(len(groups)) as pool:
        for finished in as_completed(
            [pool.submit(_run, session.config, items) for items in groups.values()]
        ):
            for report in finished.result():
                session.config.hook.pytest_runtest_logreport(report=report)
    return True


def _run(config: pytest.Config, items: list[pytest.Item]) -> list[pytest.TestReport]:
    """The reports of a child process. If it dies, every test that it did not finish has failed."""
    with tempfile.NamedTemporaryFile("r") as lines:
        options = [
            f"--{name}={config.getoption(name) or 0}" for name in ("tables", "maxfail")
        ]
        command = [
            sys.executable,
            "-m",
            "pytest",
            "--serial",
            f"--report-to={lines.name}",
            *options,
        ]
        command += [item.nodeid for item in items]
        child = subprocess.run(
            command,
            cwd=config.rootpath,
            capture_output=True,
            text=True,
            errors="replace",
        )
        reports = [
            config.hook.pytest_report_from_serializable(
                config=config, data=json.loads(line)
            )
            for line in lines
        ]
    stopped_at_failure = child.returncode == pytest.ExitCode.TESTS_FAILED and any(
        report.failed for report in reports
    )
    if stopped_at_failure:
        return reports
    finished = {report.nodeid for report in reports if report.when == "teardown"}
    reason = f"the test process ended with code {child.returncode}:\n{child.stdout[-2000:]}{child.stderr[-2000:]}"
    unfinished = (item for item in items if item.nodeid not in finished)
    return reports + [
        pytest.TestReport(it.nodeid, it.location, {}, "failed", reason, "call")
        for it in unfinished
    ]
