"""Words looked up inside their rows, and by a join where the table is too large for that."""

import pytest

from revlens.operators.lookup import with_lookup, with_summed_weights


@pytest.mark.parametrize("max_entries", [10, 1])
def test_lookup_keeps_order_repeats_and_odd_rows(spark, max_entries):
    rows = spark.createDataFrame(
        [(1, ["good", "odd", "good", None]), (2, []), (3, None), (4, ["bad"]), (4, ["bad"])], "id int, words array<string>")
    model = spark.createDataFrame([("good", 2.0), ("bad", -1.0)], "term string, weight double")
    found = with_lookup(rows.repartition(3), "words", model, "found", max_entries)
    assert sorted(((r.id, r.found) for r in found.collect()), key=lambda r: r[0]) == [
        (1, [2.0, None, 2.0, None]), (2, []), (3, None), (4, [-1.0]), (4, [-1.0])]
    sums = with_summed_weights(rows, "words", model, "score", max_entries)
    assert sorted(tuple(r) for r in sums.collect()) == [(1, 4.0), (2, 0.0), (3, 0.0), (4, -1.0), (4, -1.0)]
