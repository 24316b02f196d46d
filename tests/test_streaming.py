"""Streaming jobs across restarts, on small deliveries made up for the test."""

from datetime import datetime

from revlens.plans import activity, prepare
from revlens.schemas import LANDING_LINES, RAW_BUSINESS, RAW_REVIEWS
from revlens.sources import landing
from revlens.streaming import ingest, reviews

CATS = "restaurant_categories.csv"


def _delivery(spark, path, lines, at):
    header = landing.ROUTES_BY_TARGET["categories"].header
    rows = [(path, CATS, i, body, at) for i, body in enumerate([header] + lines)]
    return spark.createDataFrame(rows, LANDING_LINES)


def test_ingest_loads_each_delivery_once(spark, tmp_path):
    src, out, ck = (str(tmp_path / d) for d in ("src", "out", "ck"))
    t0 = datetime(2021, 1, 1, 10)
    _delivery(spark, "in/1/" + CATS, ["b1,Bars", "b2,x,y"], t0).write.parquet(f"{src}/w0")
    ingest.ingest_new_files(spark, src, out, ck)
    ingest.ingest_new_files(spark, src, out, ck)
    files = {r.file_path: r.loaded for r in ingest.loaded_files(spark, out).collect()}
    assert files == {"in/1/" + CATS: 1}
    # The same lines delivered again under a new path are a new file.
    _delivery(spark, "in/2/" + CATS, ["b1,Bars", "b2,x,y"], t0).write.parquet(f"{src}/w1")
    ingest.ingest_new_files(spark, src, out, ck)
    files = {r.file_path: r.loaded for r in ingest.loaded_files(spark, out).collect()}
    assert files == {"in/1/" + CATS: 1, "in/2/" + CATS: 1}
    assert spark.read.parquet(f"{out}/categories").count() == 2
    assert spark.read.parquet(f"{out}/rejects").count() == 2


def _reviews(spark, rows):
    return spark.createDataFrame(
        [(rid, "u", bid, 4.0, 0, 0, 0, text, date) for rid, bid, text, date in rows], RAW_REVIEWS)


def test_monthly_counts_take_late_and_repeated_reviews(spark, tmp_path):
    biz = spark.createDataFrame(
        [("b1", "A", "1 Main", "Boston", "MA", "02139", 1.0, 1.0, 4.0, 1, 1, None, "Restaurants", None),
         ("b9", "Z", "2 Main", "Boston", "MA", "02139", 1.0, 1.0, 4.0, 1, 1, None, "Shops", None)],
        RAW_BUSINESS)
    rest = prepare.restaurants(biz)
    waves = [
        [("r1", "b1", "ok", "2019-01-05 10:00:00"), ("r2", "b1", "ok", "2019-01-06 10:00:00"),
         ("r3", "b9", "ok", "2019-01-06 10:00:00")],
        [("r2", "b1", "ok", "2019-01-06 10:00:00"), ("r4", "b1", "ok", "2010-05-01 00:00:00")],
        [("r4", "b1", "ok", "2010-05-01 00:00:00"), ("r5", "b1", "ok", "2005-12-31 23:59:59")],
    ]
    src, out, ck = (str(tmp_path / d) for d in ("src", "out", "ck"))
    everything = []
    for i, wave in enumerate(waves):
        _reviews(spark, wave).write.parquet(f"{src}/w{i}")
        everything += wave
        reviews.count_new_reviews(spark, src, rest, out, ck)
    reviews.count_new_reviews(spark, src, rest, out, ck)
    got = sorted(tuple(r) for r in reviews.monthly_counts(spark, out).collect())
    batch = activity.monthly_reviews(prepare.restaurant_reviews(_reviews(spark, everything), rest))
    assert got == sorted(tuple(r) for r in batch.collect()) == [(2010, 5, 1), (2019, 1, 2)]


def test_annotation_stream_never_repeats_a_review(spark, tmp_path, small):
    from revlens.sources.exports import Exports
    lexicon = Exports(spark, small).lexicon
    text = "The service was great. The food was not good."
    src, out, ck = (str(tmp_path / d) for d in ("src", "out", "ck"))
    _reviews(spark, [("r1", "b1", text, "2019-01-01 00:00:00")]).write.parquet(f"{src}/w0")
    reviews.annotate_new_reviews(spark, src, lexicon, out, ck)
    _reviews(spark, [("r1", "b1", text, "2019-01-01 00:00:00"),
                     ("r2", "b2", "Great service.", "2019-01-01 00:00:00")]).write.parquet(f"{src}/w1")
    reviews.annotate_new_reviews(spark, src, lexicon, out, ck)
    reviews.annotate_new_reviews(spark, src, lexicon, out, ck)
    got = sorted(tuple(r) for r in reviews.annotations(spark, out).collect())
    assert got == [("b1", "food", "NEG"), ("b1", "service", "POS"), ("b2", "service", "POS")]
