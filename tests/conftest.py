import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from auditlake.cli import discover_jobs
from auditlake.session import STARTUP_SETTINGS, configure

# Each Hypothesis example runs a full Spark job over many generated rows, so a few are enough.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Tests run many tiny jobs, for which the optimizing JIT compiler costs more than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the medium dataset's path, preferring the variant with extra nulls and duplicates."""
    edge_case_dir = data_root / "odd"
    return str(edge_case_dir if edge_case_dir.exists() else data_root / "sf0.01")


@pytest.fixture(scope="module")
def job_results(request, spark, job_input):
    """Run the jobs for the module's selected tests on `job_input` and yield futures by `name`.

    Query planning dominates the runtime of small jobs, so they run concurrently.
    """
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "job_results" in item.fixturenames
    ]

    def run_job(name: str):
        return discover_jobs()[name](spark, job_input).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
