"""Command-line options for the test suite, defined at the root so they are available whichever directories are run."""

from tests.parallel import ReportWriter, run_in_groups


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR whose tables the tests read",
    )
    parser.addoption(
        "--serial", action="store_true", help="run all test modules in this one process"
    )
    parser.addoption(
        "--report-to", help="also append each result to this file, as JSON"
    )


def pytest_configure(config):
    if path := config.getoption("--report-to"):
        config.pluginmanager.register(ReportWriter(config, path))


def pytest_runtestloop(session):
    get_option = session.config.getoption
    run_serially = (
        get_option("--serial")
        or get_option("collectonly")
        or get_option("usepdb")
        or session.testsfailed
    )
    return None if run_serially else run_in_groups(session) or None
