"""Document-model questions against their reference SQL."""

from __future__ import annotations

import pytest

from roomtally.operators import clean as C
from roomtally.plans import documents as D
from tests.compare import assert_same, duck

CASES = [
    (D.doc_popular_neighbourhoods, D.POPULAR_NEIGHBOURHOODS_SQL),
    (D.doc_room_types, D.ROOM_TYPES_SQL),
    (D.doc_most_reviewed, D.MOST_REVIEWED_SQL),
    (D.doc_least_reviewed, D.LEAST_REVIEWED_SQL),
    (D.doc_available, D.AVAILABLE_SQL),
    (D.doc_active_hosts, D.ACTIVE_HOSTS_SQL),
    (D.duplicate_documents, D.DUPLICATES_SQL),
    (D.doc_city_price_profile, D.CITY_PRICE_PROFILE_SQL),
    (D.document_quality_audit, D.QUALITY_AUDIT_SQL),
    (D.clean_documents, C.CLEAN_FOR_DOCUMENTS_SQL),
    (D.flagship_popular_neighbourhoods, D.FLAGSHIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_available_order(spark, small):
    rows = D.doc_available(spark, small).collect()
    values = [r.availability_365 for r in rows]
    assert values == sorted(values, reverse=True)


def test_popular_excludes_nan_prices(spark):
    docs = spark.createDataFrame(
        [("a", 1, float("nan"), 1), ("b", 2, 500.0, 1), ("c", 3, None, 1), ("d", 4, 300.0, 1)],
        "_id string, id long, price double, minimum_nights long",
    ).selectExpr("*", "named_struct('neighbourhood', 'X') AS location")
    out = D.popular_neighbourhoods(docs).collect()
    assert [(r.neighbourhood, r.total_listings, r.avg_price) for r in out] == [("X", 1, 500.0)]
