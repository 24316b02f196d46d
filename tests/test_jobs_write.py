"""Jobs that write: every promised output exists and holds what the lazy plans compute."""

import uuid

from revlens.plans import jobs, prepare
from revlens.sources.exports import Exports
from tests.conftest import rows_of


def test_prepare_dataset_writes_all_four_tables(spark, small):
    db = f"prepared_{uuid.uuid4().hex[:8]}"
    rest = jobs.prepare_dataset_job(spark, small, db)
    ex = Exports(spark, small)
    assert rest.count() == prepare.restaurants(ex.business).count()
    assert rows_of(spark.table(f"{db}.categories")) == rows_of(prepare.restaurant_categories(ex.business))
    assert rows_of(spark.table(f"{db}.reviews")) == rows_of(jobs.restaurant_reviews_job(spark, small))
    assert rows_of(spark.table(f"{db}.users")) == rows_of(prepare.users(ex.users))


def test_catalog_etl_appends_five_flows(spark, small):
    db = f"etl_{uuid.uuid4().hex[:8]}"
    once = jobs.catalog_etl_job(spark, small, db).count()
    assert jobs.catalog_etl_job(spark, small, db).count() == 2 * once
    for flow in ("business", "users", "reviews", "categories", "annotations"):
        assert spark.table(f"{db}.{flow}").columns
    assert dict(spark.table(f"{db}.users").dtypes)["average_stars"] == "decimal(3,2)"
