"""Exact-size samples, splits and folds: sizes, class shares, completeness and repeatability."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.operators.sampling import assign_folds, exact_sample, exact_train_test_split, stratified_test_sizes


@pytest.fixture
def rows(spark):
    # Heavy copies: one value makes up a third of the rows, as a hot key could.
    data = [(i % 7, 1 if i % 5 == 0 else 0) for i in range(900)] + [(99, 1)] * 450
    return spark.createDataFrame(data, "v int, label int").repartition(5)


def test_exact_split_sizes_and_completeness(rows):
    out = exact_train_test_split(rows, 0.2, 42)
    counts = Counter(r.split for r in out.select("split").collect())
    n = rows.count()
    assert counts["test"] == math.ceil(0.2 * n) and counts["test"] + counts["train"] == n
    assert Counter(tuple(r) for r in out.select("v", "label").collect()) == Counter(tuple(r) for r in rows.collect())


def test_split_is_repeatable(rows):
    a = Counter(tuple(r) for r in exact_train_test_split(rows, 0.2, 42).where(F.col("split") == "test").select("v", "label").collect())
    b = Counter(tuple(r) for r in exact_train_test_split(rows, 0.2, 42).where(F.col("split") == "test").select("v", "label").collect())
    assert a == b


def test_stratified_split_keeps_class_shares(rows):
    out = exact_train_test_split(rows, 0.2, 42, stratify="label")
    per = Counter((r.label, r.split) for r in out.select("label", "split").collect())
    n_by = Counter(r.label for r in rows.collect())
    n = sum(n_by.values())
    n_test = math.ceil(0.2 * n)
    assert per[(0, "test")] + per[(1, "test")] == n_test
    for c, nc in n_by.items():
        share = n_test * nc / n
        assert per[(c, "test")] in (math.floor(share), math.ceil(share))


def test_largest_remainder_allocation():
    # 2 test rows over shares 1.4 and 0.6: floors 1 and 0, the larger remainder gets the extra row.
    assert stratified_test_sizes({0: 7, 1: 3}, 0.2) == {0: 1, 1: 1}


def test_folds_are_near_equal_per_class(rows):
    out = assign_folds(rows, 3, 42, stratify="label")
    per = Counter((r.fold, r.label) for r in out.select("fold", "label").collect())
    n_by = Counter(r.label for r in rows.collect())
    for c, nc in n_by.items():
        sizes = [per[(f, c)] for f in range(3)]
        assert sum(sizes) == nc and all(s in (nc // 3, -(-nc // 3)) for s in sizes)


def test_exact_sample_is_a_sub_multiset(rows):
    got = Counter(tuple(r) for r in exact_sample(rows, 100, 42).collect())
    base = Counter(tuple(r) for r in rows.collect())
    assert sum(got.values()) == 100
    assert all(base[k] >= v for k, v in got.items())
    assert sum(Counter(tuple(r) for r in exact_sample(rows, 10_000, 42).collect()).values()) == rows.count()


def test_stratified_test_rows_add_up_exactly(rows):
    out = exact_train_test_split(rows, 0.3, 7, stratify="label")
    n_test = Counter(r.split for r in out.select("split").collect())["test"]
    assert n_test == math.ceil(0.3 * rows.count())


def test_five_folds_are_near_equal_per_class(rows):
    out = assign_folds(rows, 5, 3, stratify="label")
    per = Counter((r.fold, r.label) for r in out.select("fold", "label").collect())
    n_by = Counter(r.label for r in rows.collect())
    for c, nc in n_by.items():
        sizes = [per[(f, c)] for f in range(5)]
        assert sum(sizes) == nc and max(sizes) - min(sizes) <= 1


def test_split_does_not_depend_on_how_the_input_is_split(spark, rows):
    first, second = (exact_train_test_split(df, 0.2, 42).where("split = 'test'").select(*rows.columns) for df in (rows, rows.repartition(7)))
    assert Counter(map(tuple, first.collect())) == Counter(map(tuple, second.collect()))


def test_folds_of_a_split_keep_its_keys(rows, monkeypatch):
    split = exact_train_test_split(rows, 0.2, 42, stratify="label")
    monkeypatch.setattr("tarmac.operators.sampling.with_random_key", None)  # keying the rows again would fail
    out = assign_folds(split.where(F.col("split") == "train"), 3, 42, stratify="label")
    sizes = Counter((r.label, r.fold) for r in out.collect())
    for label in (0, 1):
        of_label = [sizes[label, fold] for fold in range(3)]
        assert min(of_label) > 0 and max(of_label) - min(of_label) <= 1
