import pytest

from feedhouse.plans import quality, records
from tests.helpers import as_multiset, duckdb_rows, spark_rows

CASES = [
    (records.checkin_times_job, records.CHECKIN_TIMES_SQL, ["checkin_feed"]),
    (records.business_categories_job, records.BUSINESS_CATEGORIES_SQL, ["business_feed"]),
    (quality.count_user_chunks_job, quality.COUNT_USER_CHUNKS_SQL, ["user_feed"]),
    (quality.orphan_facts_job, quality.ORPHAN_FACTS_SQL,
     ["business_feed", "user_feed", "review_feed", "tip_feed"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, tables, folder):
    feed_dir = f"{data_root}/{folder}"
    assert as_multiset(spark_rows(job(spark, feed_dir))) == \
        as_multiset(duckdb_rows(sql, feed_dir, tables))
