import os
import tempfile

import pytest

from coinpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("coinpulse-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="coinpulse-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


#: Made-up documents with the awkward cases: NULL id and text, empty and blank texts, repeated
#: rows, one very long text, and a column named like one the operators make.
ODD = [(1, "", "a", 0), (2, None, "a", 1), (None, "no id here at all", "b", 2), (3, " \n ", None, 3),
       (4, "the same text twice in a row", "b", 4), (4, "the same text twice in a row", "b", 4),
       (5, "the same text twice in a row", "b", 5), (6, "long words repeated " * 20_000, "c", 6)]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, source string, slot int")


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)
