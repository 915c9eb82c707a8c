"""Each query with an independent SQL statement matches it on the test tables.

Run on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

import pytest

from cartwise import jobs
from cartwise.reference_sql import names, sql_text
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, data_root, name, folder):
    source = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, source), source, sql_text(name))


def test_every_sql_file_has_a_query():
    assert all(callable(getattr(jobs, n, None)) for n in names())
