"""Stores that are reset, compacted or written by two loads at once, also when one of them stops half way."""

from __future__ import annotations

import os
import threading
import time

import pytest
from helpers import export_folder
from salesmart.plans import warehouse
from salesmart.plans.load import load_star
from salesmart.plans.summary import refresh_daily_summary, season_to_date
from salesmart.plans.warehouse import Warehouse, new_root
from salesmart.plans.writer import LOCK, single_writer
from salesmart.sources import read_raw

SALES = [(i, f"2025-08-{28 + i % 3}T10:{i % 60:02d}:{i % 7:02d}", i % 5 or None, 1, 1, float(i)) for i in range(1, 91)]


class Interrupted(Exception):
    """Raised in the test in place of a crash."""


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw(spark, export_folder(spark, transactions=SALES, stands=[(1, "Grill"), (2, None)], menu=[(1, "Soup", 1.0)]))


def _loaded(spark, raw, loads=3) -> Warehouse:
    wh = Warehouse(spark, new_root(spark, "store"))
    for n in range(loads):
        part = raw.transactions().where(f"transaction_id > {n * 90 // loads} and transaction_id <= {(n + 1) * 90 // loads}")
        load_star(wh, raw.stands(), raw.menu(), part)
    return wh


def _files(wh, name):
    return [f for folder, _, names in os.walk(wh.path(name)) for f in names if f.endswith(".parquet")]


def test_second_writer_waits_and_a_dead_one_does_not_block(spark):
    wh = Warehouse(spark, new_root(spark, "lock"))
    order = []

    def write(name):
        with single_writer(wh, lease=5):
            order.append(name)
            time.sleep(1)
            order.append(name)

    writers = [threading.Thread(target=write, args=(n,)) for n in range(3)]
    for w in writers:
        w.start()
    for w in writers:
        w.join()
    assert len(order) == 6 and all(order[i] == order[i + 1] for i in (0, 2, 4))

    with open(wh.path(LOCK), "w") as f:
        f.write("a writer that died 7")
    began = time.monotonic()
    with single_writer(wh, lease=2):
        assert time.monotonic() - began >= 2
    assert not os.path.exists(wh.path(LOCK))


def test_summary_counts_every_sale_once(spark, raw, monkeypatch):
    wh = _loaded(spark, raw, loads=2)
    write = Warehouse.append
    monkeypatch.setattr(Warehouse, "append", lambda *a: (_ for _ in ()).throw(Interrupted()))
    with pytest.raises(Interrupted):
        refresh_daily_summary(wh)
    monkeypatch.setattr(Warehouse, "append", write)
    assert refresh_daily_summary(wh) == refresh_daily_summary(wh) == 90
    last = season_to_date(wh).orderBy("day").collect()[-1]
    assert (last.total_revenue, last.total_transactions, last.active_vendors) == (sum(s[5] for s in SALES), 90, 4)
