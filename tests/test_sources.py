from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from loanwatch.plans.monthly import ForecastRun
from loanwatch.sources.stage import Workspace
from loanwatch.sources.tables import InputTables, read_jdbc


def test_jdbc_scan_in_parallel_ranges(spark):
    url = "jdbc:derby:memory:loanwatch_test;create=true"
    rows = spark.range(100).select(F.col("id").alias("loan_id"), (F.col("id") % 7).alias("ppd"))
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows.write.mode("overwrite").jdbc(url, "SNAPSHOTS", properties=props)
    df = read_jdbc(spark, url, "SNAPSHOTS", partition_column="LOAN_ID", lower_bound=0,
                   upper_bound=100, num_partitions=4, properties=props)
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == 100 and df.agg(F.sum("PPD")).first()[0] == sum(i % 7 for i in range(100))


def test_stage_write_replaces_and_partitions_stay(spark):
    ws = Workspace.fresh(spark, "stage-test")
    ws.write(spark.range(3), "t")
    assert ws.read("t").count() == 3
    ws.write(spark.range(5), "t")
    assert ws.read("t").count() == 5
    a = spark.createDataFrame([(date(2020, 1, 1), 1), (date(2020, 2, 1), 2)], "as_of date, v int")
    ws.write_partitions(a, "p", ["as_of"])
    ws.write_partitions(spark.createDataFrame([(date(2020, 2, 1), 9)], "as_of date, v int"), "p", ["as_of"])
    assert sorted((r.as_of.month, r.v) for r in ws.read("p").collect()) == [(1, 1), (2, 9)]
    assert ws.exists("p")


def test_resumed_run_reuses_finished_stages(spark, warehouse):
    tables = InputTables(spark, warehouse)
    ws = Workspace.fresh(spark, "resume-test")
    first = ForecastRun(tables, ws)
    rates = first.delinquency_rates().collect()
    resumed = ForecastRun(tables, ws, reuse=True)
    again = resumed.delinquency_rates().collect()
    resumed.roll_rates()
    assert sorted(map(tuple, rates)) == sorted(map(tuple, again))
    assert "vintage_cube" not in resumed.built and "delinquency_rates" not in resumed.built
    assert "roll_rates" in resumed.built


def test_scale_conf_sizes_partitions():
    from loanwatch.session import scale_conf
    conf = scale_conf(100 * 1024 ** 4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert scale_conf(10)["spark.sql.shuffle.partitions"] == "8"


def test_feed_import_sets_damaged_lines_aside(spark):
    from loanwatch.plans.incremental import import_indicator_feed
    from loanwatch.schemas import INDICATORS
    ws = Workspace.fresh(spark, "feed-test")
    good = [(["202001", "물가, \"기대\"", "FMB", " n ", "", None, "1,234.5 "], '202001,"물가, ""기대""",FMB, n ,"",,"1,234.5 "'),
            (["202002", "뷁 확장", "K", None, None, None, None], "202002,뷁 확장,K,,,,")]
    bad = [("202003,s,K,n,n,", "fields"), ("202004,s,K,n,n,,1,2", "fields"), ("20205,s,K,n,n,,1", "time"), ("202013,s,K,n,n,,1", "time"), (",s,K,n,n,,1", "time")]
    lines = [",".join(INDICATORS.names), good[0][1], *[b for b, _ in bad], good[1][1], good[1][1]]
    folder = Path(ws.root.removeprefix("file:"))
    folder.mkdir(parents=True)
    (folder / "feed.csv").write_bytes(("\n".join(lines) + "\n").encode("cp949"))
    got = import_indicator_feed(ws, ws.path("feed.csv")).collect()
    assert [list(r)[:7] for r in got if r.reason is None] == [good[0][0], good[1][0], good[1][0]]
    assert [r.reason for r in got if r.reason] == [reason for _, reason in bad]
    assert all(list(r)[:7] == [None] * 7 for r in got if r.reason == "fields") and got[3].time == "20205"
    assert sorted(map(tuple, ws.read("feed_quarantine").collect())) == sorted(bad)
