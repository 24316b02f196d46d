"""Round trips through every sink, in fresh folders (values are made up for the test)."""

import uuid

import pytest
from revlens.schemas import PREPARED_BUSINESS

ROWS = [
    ("b1", 'Al "Big" Diner, Jr', "", "Boston ", "MA", "02139", 42.1234567, -71.5, 4.5, 10),
    ("b2", "Café Ünïcode 🙂", None, "Cambridge", "MA", "", 42.0, -71.0, 3.0, 0),
    ("b3", " padded ", "1 Main St, Suite 2", "Austin", "TX", "78701-1234", 1e-7, 0.1, 1.0, 99),
]


@pytest.fixture()
def biz(spark):
    return spark.createDataFrame(ROWS, PREPARED_BUSINESS)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_command_line_lists_jobs(capsys):
    from revlens.__main__ import main
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "category_ratings" in names and "annotate_reviews" in names
