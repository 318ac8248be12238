"""Rating shifts by hand, against SQL, and as a stream whose later rows move an alert."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from revlens.plans import ratings
from revlens.streaming import jobs
from tests.conftest import duck


def made_up_reviews(stars, business="b", start=0):
    day = datetime(2024, 1, 1, 12)
    return [(f"{business}{i + start}", "u", business, s, "made-up text", day + timedelta(days=i + start), 0) for i, s in enumerate(stars)]


def test_turn_is_found_moved_and_withdrawn_as_reviews_arrive(spark, tmp_path):
    source = str(tmp_path / "reviews.parquet")

    def alerts(rows):
        spark.createDataFrame(rows, jobs.REVIEWS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        return {r.business_id: r for r in jobs.rating_shift_alerts(spark, str(tmp_path), str(tmp_path)).collect()}

    first = alerts(made_up_reviews([4.0] * 12 + [1.0] * 12) + made_up_reviews([3.0, 4.0] * 12, "calm") + made_up_reviews([1.0] * 9 + [5.0] * 9, "few"))
    assert set(first) == {"b"}
    assert tuple(first["b"])[1:] == (date(2024, 1, 13), 12, 4.0, 12, 1.0)
    moved = alerts(made_up_reviews([5.0] * 40, start=24))
    assert (moved["b"].turned_on, moved["b"].reviews_before) == (date(2024, 1, 25), 24)
    edited = [(i, u, b, 5.0, t, at + timedelta(hours=1), n) for i, u, b, _, t, at, n in made_up_reviews([0.0] * 24)]
    assert alerts(edited) == {}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_shifts_match_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    expected = duck(tables).execute(ratings.RATING_SHIFTS_SQL).fetchall()
    found = ratings.current_rating_shifts(spark, tables).collect()
    assert expected and {tuple(r)[:3] for r in found} == {r[:3] for r in expected}
    means = {r[0]: (r[3], r[5]) for r in expected}
    assert all((r.mean_before, r.mean_after) == pytest.approx(means[r.business_id]) for r in found)
