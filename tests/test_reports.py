import pytest
from pyspark.sql import functions as F
from revlens.plans import jobs, prepare, reports
from revlens.plans.checks_sql import PREPARED_RESTAURANTS_SQL
from revlens.sources.exports import Exports
from tests.conftest import data_root, duck


def test_saved_questions_give_the_rows_of_their_jobs(spark, small):
    found = jobs.run_saved_queries_job(spark, small)
    columns = {"businesses_per_state": ("state", "num_restaurants"),
               "category_ratings": ("category", "avg_stars"), "best_rated": ("name", "stars"),
               "worst_rated": ("name", "stars"), "star_histogram": ("star_rating", "count"),
               "categories_per_business": ("name", "cnt"),
               "five_star_categories": ("category", "review_count"),
               "businesses_per_city": ("city", "cnt")}
    for question, (label, value) in columns.items():
        job = getattr(jobs, f"{question}_job")(spark, small)
        expected = job.select(F.col(label).cast("string"), F.col(value).cast("double")).collect()
        rows = found.where(F.col("question") == question).select("label", "value").collect()
        assert sorted(map(tuple, rows)) == sorted(map(tuple, expected)), question


def test_saved_questions_give_the_same_rows_on_a_database(spark):
    folder = f"{data_root()}/sf0.01"
    database = duck(folder)
    for name, sql in (("business", PREPARED_RESTAURANTS_SQL),
                      ("categories", prepare.RESTAURANT_CATEGORIES_QUERY_SQL)):
        database.execute(f"CREATE TABLE {name} AS {sql}")
    args = {**reports.QUESTION_PARAMETERS, "more_than": 2}
    for question, text in reports.SAVED_QUESTIONS.items():
        tables = {"business": jobs.restaurants_job(spark, folder),
                  "categories": jobs.restaurant_categories_job(spark, folder)}
        found = reports.run_saved_queries(spark, tables, {question: text}, args).collect()
        rows = database.sql(reports._with_values(text, args)).fetchall()
        assert rows and sorted((r.label, round(r.value, 9)) for r in found) == sorted(
            (str(label), round(float(value), 9)) for label, value in rows), question


def test_colons_in_quoted_text_are_no_parameters():
    text = "SELECT ':most', 'it''s a:b', x::int WHERE n < :most"
    assert reports._with_values(text, {"most": 3}) == text.replace("< :most", "< 3")


@pytest.mark.parametrize("compression", ["gzip", None])
def test_archived_texts_come_back_intact(spark, odd, tmp_path, compression):
    reviews = prepare.dedup_reviews(Exports(spark, odd).reviews)
    rows = [tuple(r) for r in reviews.collect()]
    at = reviews.columns.index("text")
    rows += [(*rows[0][:at], text, *rows[0][at + 1:])
             for text in (' a,"b"\\ \r\n\r\\"\n\t', "", None, '"', "\\")]
    source = spark.createDataFrame(rows, reviews.schema)
    back = reports.export_texts(source, f"{tmp_path}/texts", compression)
    assert back.columns == source.columns
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))
