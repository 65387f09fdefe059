"""The versioned table: what a batch writes, and what stays readable after a stop."""

import datetime

import pytest

from platewise.functions.columns import TOTALS
from platewise.plans.diner_days import add_days, version_report
from platewise.sources.versioned import VersionedTable

DAY = datetime.date(2024, 1, 1)


def _days(spark, rows):
    return spark.createDataFrame([(DAY + datetime.timedelta(d), u, x, 0.0, 0.0, 0.0) for d, u, x in rows], "date date, user_id long, " + ", ".join(f"{t} double" for t in TOTALS))


def _read(table, version=None):
    return {((r.date - DAY).days, r.user_id): r.total_calories for r in table.read(version).collect()}


@pytest.fixture()
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), "user_id")


def test_a_batch_writes_its_diners_only_and_earlier_versions_stay(spark, table):
    assert table.read() is None and table.current_version() == 0
    add_days(table, "a", _days(spark, [(0, 1, 10.0), (1, 1, 20.0), (0, 2, 5.0)]))
    add_days(table, "b", _days(spark, [(0, 1, 1.0), (2, 1, 3.0)]))
    first, second = {(0, 1): 10, (1, 1): 20, (0, 2): 5}, {(0, 1): 11, (1, 1): 20, (2, 1): 3, (0, 2): 5}
    assert (_read(table, 1), _read(table, 2), _read(table)) == (first, second, second)
    written = table.history().where("written = 2")
    assert {r.user_id for r in written.collect()} == {1}
    table.compact()
    assert (_read(table, 1), _read(table, 2), table.current_version()) == (first, second, 2)
    add_days(table, "c", _days(spark, [(0, 2, 1.0)]))
    assert _read(table) == second | {(0, 2): 6} and _read(table, 2) == second


def test_a_stopped_batch_leaves_the_table_and_can_be_repeated(spark, table, monkeypatch):
    add_days(table, "a", _days(spark, [(0, 1, 10.0)]))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(table, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            add_days(table, "b", _days(spark, [(0, 1, 1.0)]))
    assert _read(table) == {(0, 1): 10}
    for _ in range(2):
        assert add_days(table, "b", _days(spark, [(0, 1, 1.0)])) == 2
    table.compact()
    add_days(table, "b", _days(spark, [(0, 1, 1.0)]))
    assert _read(table) == {(0, 1): 11} and table.current_version() == 2
    with pytest.raises(ValueError):
        table.read(9)


def test_a_table_kept_by_day_writes_only_the_days_of_a_batch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "user_id", "date", near="date")
    days = [[(0, 1, 10.0), (1, 1, 20.0), (0, 2, 5.0)], [(0, 1, 1.0), (2, 1, 3.0)]]
    versions = [(add_days(table, label, _days(spark, rows)), label) for label, rows in zip("ab", days)]
    assert _read(table, 1) == {(0, 1): 10, (1, 1): 20, (0, 2): 5}
    assert _read(table) == {(0, 1): 11, (1, 1): 20, (2, 1): 3, (0, 2): 5}
    assert sorted(((r.date - DAY).days, r.user_id) for r in table.history().where("written = 2").collect()) == [(0, 1), (2, 1)]
    report = {r.month: tuple(r)[1:] for r in version_report(table, versions).collect()}
    assert report == {"a": (2, 3, 0, 3, 35.0), "b": (1, 1, 1, 4, 39.0)}
