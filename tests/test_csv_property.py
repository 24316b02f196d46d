"""Property: any fields written as CSV come back from the line splitter unchanged."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.sources.landing import split_csv_line

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\'é🙂-;')), max_size=8)
ROW = st.lists(FIELD, min_size=1, max_size=6)


def encode(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=5, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_split_recovers_written_fields(spark, rows):
    lines = [(i, encode(r)) for i, r in enumerate(rows)]
    df = spark.createDataFrame(lines, "i int, line string")
    got = {r.i: r.v for r in df.select("i", split_csv_line(F.col("line")).alias("v")).collect()}
    for i, fields in enumerate(rows):
        want = [f if f != "" else None for f in fields]
        if fields == [""]:
            want = [None]  # an empty line is one empty field
        assert got[i] == want, (lines[i], got[i], want)
