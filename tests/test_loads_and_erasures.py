"""Jobs that change stored tables step by step: nothing is half done after a stop, and a repeated run completes."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from memberlens.plans import dashboard, erasure, search_ingest
from memberlens.plans.storage import VersionedTable
from memberlens.schemas import SOURCE_TABLES
from memberlens.session import table_path


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def write_day(folder, day, text):
    path = folder / f"log_day={day}"
    path.mkdir(parents=True)
    (path / "part.txt").write_bytes(text.encode())


GOOD = "10:00:00\tc1\t[latte]\t1 2\tu"


def test_logs_load_each_day_once_and_whole(spark, tmp_path, monkeypatch):
    logs, tables = tmp_path / "logs", f"file://{tmp_path}/tables"
    write_day(logs, "2026-11-01", f"{GOOD}\n\n{GOOD}\nbad line\r\n")
    report = search_ingest.ingest_search_logs(spark, str(logs), tables)
    first = [(dt.date(2026, 11, 1), 4, 2, 2)]
    assert rows(report) == first
    write_day(logs, "2026-11-02", f"{GOOD}\n{GOOD}\r\n10:00:00\tc\t[tea]\t1 2\r\tu\n")

    plain, calls = DataFrameWriter.parquet, []

    def stopped_at_second(self, path, *args, **kwargs):
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return plain(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopped_at_second)
    with pytest.raises(RuntimeError):
        search_ingest.ingest_search_logs(spark, str(logs), tables)
    monkeypatch.undo()
    stored = search_ingest.SearchLogTables(spark, tables)
    assert stored.loaded_days() == {"2026-11-01"} and stored.lines().count() == 2 and stored.quarantine().count() == 2

    both = first + [(dt.date(2026, 11, 2), 3, 2, 1)]
    assert rows(search_ingest.ingest_search_logs(spark, str(logs), tables)) == both
    assert stored.load(str(logs)) == [] and rows(search_ingest.ingest_search_logs(spark, str(logs), tables)) == both
    assert {r.line for r in stored.quarantine().collect()} == {"", "bad line\r", "10:00:00\tc\t[tea]\t1 2\r\tu"}


@pytest.mark.parametrize("stop_at", [1, 4, 8])
def test_stopped_erasure_completes_when_repeated(spark, tmp_path, monkeypatch, stop_at):
    warehouse = f"file://{tmp_path}/warehouse"
    for name, (owner, _) in erasure.PERSONAL.items():
        schema = SOURCE_TABLES[name]
        made = [tuple(i if f.name == owner else 7 if f.dataType.typeName() == "long" else None for f in schema) for i in (1, 2, 2, 3, None)]
        VersionedTable(spark, f"{warehouse}/{name}").commit(spark.createDataFrame(made, schema))
    requests = spark.createDataFrame([(2,), (9,), (2,), (None,)], "member_id bigint")
    plain, calls = VersionedTable.commit, []

    def stopped(self, *args, **kwargs):
        calls.append(self.path)
        if len(calls) == stop_at:
            raise RuntimeError("stopped")
        return plain(self, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "commit", stopped)
    with pytest.raises(RuntimeError):
        erasure.erase_members(spark, requests, warehouse)
    monkeypatch.undo()
    expected = [(n, 5, 2 * (n in ("member", "member_addr")), 2 * (n not in ("member", "member_addr"))) for n in sorted(erasure.PERSONAL)]
    assert rows(erasure.erase_members(spark, requests, warehouse)) == expected
    state = {n: VersionedTable(spark, f"{warehouse}/{n}").current() for n in erasure.PERSONAL}
    assert rows(erasure.erase_members(spark, requests, warehouse)) == expected
    assert state == {n: VersionedTable(spark, f"{warehouse}/{n}").current() for n in erasure.PERSONAL}
    rides = VersionedTable(spark, f"{warehouse}/delivery").read()
    assert rides.where("member_id IS NULL AND member_addr_id IS NULL").count() == 2 and rides.where("order_id = 7").count() == 5


def test_failed_refresh_keeps_the_charts(spark, sf001, monkeypatch):
    charts = rows(dashboard.refresh_dashboard(spark, sf001))
    assert charts == rows(dashboard.refresh_dashboard(spark, sf001)) and len({r[:3] for r in charts}) == len(charts)
    broken = lambda *a, **k: spark.range(3).select(F.raise_error(F.lit("stopped")).cast("string").alias("chart"))
    monkeypatch.setattr(dashboard, "dashboard_charts", broken)
    with pytest.raises(Exception, match="stopped"):
        dashboard.refresh_dashboard(spark, sf001)
    assert rows(VersionedTable(spark, table_path(spark, "dashboard")).read(dashboard.CHARTS)) == charts
