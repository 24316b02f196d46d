"""Loading jobs keep their promises whatever the order, grouping or repetition of their runs."""

import random

import pytest

from revlens.plans import current_tables, jobs, mapped_load
from revlens.sources import landing
from revlens.sources.exports import Exports
from tests.conftest import duck, rows_of, sql_rows


@pytest.fixture
def database(request):
    return f"{request.node.name.split('[')[0]}_{random.getrandbits(40):x}"


def landed(spark, bodies, name="users.csv"):
    """Lines made up for the test."""
    return spark.createDataFrame([(f"f/{name}", name, i, b) for i, b in enumerate(bodies)],
                                 "file_path string, file_name string, offset long, body string")


def test_values_with_trailing_line_breaks_are_rejected(spark):
    good = "b,n,a,c,s,p,1.5,2.5,3.0,4,1"
    parsed = landing.parse_lines(landed(
        spark, [good, good + "\r", good + "\r\r", good + "\n", good + "\u0085", good + " "],
        "restaurants.csv"))
    status = {r["offset"]: r["status"] for r in parsed.collect()}
    assert [status[i] for i in range(6)] == ["accept", "accept", *["reject"] * 4]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_merge_in_any_grouping_ends_with_the_newest_rows(spark, request, which, database):
    folder = request.getfixturevalue(which)
    lines = Exports(spark, folder).landing
    paths = [r[0] for r in lines.select("file_path").distinct().collect()]
    random.Random(2).shuffle(paths)
    for part in (paths[::2], paths[1::2]):
        current_tables.merge_landed_tables(lines.where(lines.file_path.isin(part)), database)
    again = current_tables.merge_landed_tables(lines, database)
    expected = sql_rows(duck(folder), current_tables.MERGED_RESTAURANTS_SQL)
    assert rows_of(again["business"]) == expected
    files = set(spark.table(f"{database}.business").inputFiles())
    once_more = current_tables.merge_landed_tables(lines, database)
    assert set(spark.table(f"{database}.business").inputFiles()) == files
    assert rows_of(once_more["users"].groupBy("user_id").count().where("count > 1")) == []
    assert once_more["reviews"].columns == landing.ROUTES_BY_TARGET["reviews"].columns


def write_deliveries(folder):
    """Made-up files with long, broken and blank lines, carriage returns and a byte order mark."""
    header = landing.ROUTES_BY_TARGET["categories"].header
    files = {
        "a/1/restaurant_categories.csv": [header, "b1,Pizza", "b1", "", "b2,\"Café, Bar\"\r", "b3,x\ry"],
        "a/b+c %20/restaurant_categories.csv": ["b1,é" + "x" * 300_000, "a,b,c", "é,ü,ö", "b,c"],
        "a/2/reviews_notext.csv": ["r,u,b,5,1,1,1,2020-01-01 00:00:00", "r,u,b,five,1,1,1,"],
        "a/2/notes.txt": ["nothing"], "a/2/users.csv.tmp": ["nothing"]}
    for path, lines in files.items():
        target = folder / path
        target.parent.mkdir(parents=True, exist_ok=True)
        mark = b"\xef\xbb\xbf" if path.startswith("a/1") else b""
        target.write_bytes(mark + "".join(line + "\n" for line in lines).encode())
    return {"a/1/restaurant_categories.csv": (3, 1, 2),
            "a/b+c %20/restaurant_categories.csv": (2, 2, 0), "a/2/reviews_notext.csv": (1, 1, 0)}


def test_mapped_load_counts_lost_values(spark, database):
    spark.sql(f"CREATE DATABASE {database}")
    (spark.createDataFrame([("1", "4.5", "2020-01-01 10:00:00"), ("x", "4.55", "2020-01-01"),
                            (None, "99", None), ("99999999999", "-1", "2020-02-30 10:00:00")],
                           "n string, `my stars` string, day string")
     .write.saveAsTable(f"{database}.source"))
    mapping = [mapped_load.Entry("source", "n", "count", "int"),
               mapped_load.Entry("source", "my stars", "stars", "decimal(2,1)"),
               mapped_load.Entry("source", "day", "day", "time")]
    for _ in range(2):
        report = mapped_load.load_mapped_tables(spark, mapping, database, f"{database}_to")
        assert {tuple(r)[1:] for r in report.collect()} == {
            ("n", "count", 3, 2), ("my stars", "stars", 4, 2), ("day", "day", 3, 2)}
    table = spark.table(f"{database}_to.source")
    assert table.count() == 8 and dict(table.dtypes) == {
        "count": "int", "stars": "decimal(2,1)", "day": "timestamp_ntz"}
    assert len({e.source for e in mapped_load.default_mapping()}) == 5


def test_a_second_run_replaces_the_prepared_tables(spark, small, database):
    for _ in range(2):
        rows = rows_of(jobs.prepare_dataset_job(spark, small, database))
    assert rows_of(spark.table(f"{database}.business")) == rows
    assert spark.table(f"{database}.users").count() == Exports(spark, small).users.count()
    published = jobs.publish_dataset_job(spark, small, database + "p")
    assert set(published.columns) == {"business_id", "change", "changed_columns"}
    landed_rows = {r["business_id"] for r in spark.table(f"{database}p.business").collect()}
    changes = {r["business_id"]: r["change"] for r in published.collect()}
    assert landed_rows >= {key for key, change in changes.items() if change != "removed"}
