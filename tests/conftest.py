import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from meterflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session whose time zone is neither UTC nor local and observes DST, to expose any dependence on it."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("meterflow-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """The path of the standard dataset and, if available, of a variant with nulls and duplicates."""
    if request.param == "odd" and not (data_root / "odd").is_dir():
        pytest.skip("the data has no odd copy")
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def start_all(request):
    """Yield a helper that runs a function concurrently for each selected ``name`` in the module and returns the futures.

    Concurrency helps because a query on small tables spends most of its time in single-threaded planning.
    """
    cases = (item for item in request.session.items if item.module is request.module)
    names = dict.fromkeys(item.callspec.params["name"] for item in cases)
    pool = ThreadPoolExecutor(5)
    yield lambda func: {name: pool.submit(func, name) for name in names}
    pool.shutdown(cancel_futures=True)
