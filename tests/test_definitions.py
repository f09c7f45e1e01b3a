"""Every query with a SQL definition returns exactly the rows of that definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from indexwarden.definitions import definition_files
from indexwarden.registry import get_all_queries
from tests.awkward_data import write_tables
from tests.comparison import assert_matches_reference, assert_same_rows

QUERIES = get_all_queries()
DEFINED_QUERIES = [name for name in QUERIES if name in definition_files()]
CASES = [
    (name, tables) for name in DEFINED_QUERIES for tables in ("realistic", "awkward")
]
CASES += [
    (name, "as_if_large") for name in DEFINED_QUERIES if not name.startswith("stream_")
]
QUERIES_WITH_ROWS_ON_EMPTY_INPUT = [
    "daily_validation_report",
    "import_health_job",
    "import_status_messages",
]
ITERATIVE_QUERIES = [
    "security_identity_clusters",
    "successor_chains",
    "findings_ledger_merge",
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, awkward_dir
) -> Iterator[dict[tuple, Future]]:
    """The selected cases of `test_query_equals_its_definition`, run side by side.

    On tables this small a query mostly waits for one short stage after another.
    """
    # Where nothing counts as small, the queries take the plans that they take on a cluster.
    as_if_large = spark.newSession()
    as_if_large.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    setups = {
        "realistic": (spark, sample_dir),
        "awkward": (spark, awkward_dir),
        "as_if_large": (as_if_large, awkward_dir),
    }

    def compare(name: str, tables: str) -> int:
        session, folder = setups[tables]
        return assert_matches_reference(QUERIES[name](session, folder), name, folder)

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.originalname == test_query_equals_its_definition.__name__
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables", CASES)
def test_query_equals_its_definition(comparisons, name, tables):
    assert comparisons[name, tables].result() > 0


@pytest.mark.parametrize(
    "name",
    [*QUERIES_WITH_ROWS_ON_EMPTY_INPUT, *ITERATIVE_QUERIES, "stream_booking_delay"],
)
def test_on_empty_tables(spark, empty_dir, name):
    n_rows = assert_matches_reference(QUERIES[name](spark, empty_dir), name, empty_dir)
    assert (n_rows > 0) == (name in QUERIES_WITH_ROWS_ON_EMPTY_INPUT)


@pytest.mark.parametrize(
    "other", [[(1, 0.5)], [(1, 0.5), (1, 0.5001)], [(1, 0.5), (None, 0.5)]]
)
def test_the_comparison_notices_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5), (1, 0.5)], other)
