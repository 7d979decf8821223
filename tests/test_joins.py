"""Tests for the lookup join and its size-based choice of join strategy."""

import pytest

from holdfast.operators import joins
from holdfast.operators.joins import Lookup
from tests.support import collect_by_key, make_df

NAMES_BY_KEY = {"hot": "shared account", "cold": "someone", "unused": "nobody"}
JOIN_KEYS = ["hot"] * 2_000 + ["cold", "unknown", None, None]


def run_lookup_join(spark, how):
    lookup = Lookup(
        make_df(spark, "key string, name string", NAMES_BY_KEY.items()), ["key"]
    )
    return lookup.attach(
        make_df(spark, "number int, key string", enumerate(JOIN_KEYS)), how
    )


@pytest.mark.usefixtures("either_size")
def test_left_and_inner_joins_match_rows_without_duplicates(spark):
    expected = {row_id: NAMES_BY_KEY.get(key) for row_id, key in enumerate(JOIN_KEYS)}
    assert collect_by_key(run_lookup_join(spark, "left"), "number", "name") == expected
    assert collect_by_key(run_lookup_join(spark, "inner"), "number", "name") == {
        row_id: name for row_id, name in expected.items() if name
    }


def test_small_lookup_is_broadcast(spark, capsys):
    run_lookup_join(spark, "left").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


@pytest.mark.parametrize(
    "payload", ["wide", "binary(wide)", "array(wide)", "cast(wide as variant)"]
)
def test_lookup_with_few_wide_rows_is_not_broadcast(
    spark, monkeypatch, capsys, payload
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    lookup_df = (
        spark.range(2)
        .selectExpr("id", "repeat('x', 600) as wide")
        .selectExpr("id", f"{payload} as `a.b`")
    )
    Lookup(lookup_df, ["id"]).attach(spark.range(5)).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.usefixtures("as_if_large")
def test_large_lookup_uses_salted_shuffle_join(spark, capsys):
    run_lookup_join(spark, "left").explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and "_salt" in plan


def test_filtering_large_lookup_to_batch_keys_avoids_salting(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    lookup = Lookup(
        make_df(spark, "key int, square int", [(key, key**2) for key in range(500)]),
        ["key"],
    )
    batch_df = make_df(spark, "number int, key int", enumerate([3, 3, -1, None]))

    joined_df = lookup.narrowed_to(batch_df).attach(batch_df)

    assert collect_by_key(joined_df, "number", "square") == {
        0: 9,
        1: 9,
        2: None,
        3: None,
    }
    joined_df.explain()
    assert "_salt" not in capsys.readouterr().out
