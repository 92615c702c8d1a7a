"""Deliveries are applied and audited one by one. All records are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from bourse.schema import CANONICAL_COLUMNS
from bourse.streaming.audit import DeliveryAudit, delivery_audit
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in ("market_daily", "market_updates")]


def rows(df):
    return [tuple(r) for r in df.select(*CANONICAL_COLUMNS).collect()]


def test_a_published_audit_row_never_changes(spark, tmp_path):
    schema = "delivery_id long, Stock_Index string, Date string, Close_Price double, delivered_at timestamp_ntz"
    at = dt.datetime(2020, 1, 1)
    batch = lambda *ids: spark.createDataFrame([(i, "A", f"2020-01-{i:02d}", None, at) for i in ids], schema)
    audit = DeliveryAudit(spark, str(tmp_path / "audit"))
    counts = lambda df: {r.delivery_id: r.n_records for r in df.collect()}
    audit.apply_batch(batch(1, 1, 2), 0)
    assert counts(audit.table()) == {1: 2} and counts(audit.last()) == {2: 1}
    audit.apply_batch(batch(2, 2), 1)
    assert counts(audit.table()) == {1: 2} and counts(audit.last()) == {2: 3}
    audit.apply_batch(batch(3, 5, 1), 2)
    audit.apply_batch(batch(3, 5, 1), 2)  # replayed
    assert counts(audit.table()) == {1: 2, 2: 3, 3: 1} and counts(audit.last()) == {5: 1}


def test_streamed_audit_equals_the_audit_of_the_whole_log(spark, tables, tmp_path):
    updates = tables[1]
    audit = DeliveryAudit(spark, str(tmp_path / "audit"))
    middle = updates.approxQuantile("delivery_id", [0.5], 0)[0]
    audit.apply_batch(updates.where(f"delivery_id < {middle}"), 0)
    audit.apply_batch(updates.where(f"delivery_id >= {middle}"), 1)
    got = audit.table().unionByName(audit.last())
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in delivery_audit(updates).collect()])
