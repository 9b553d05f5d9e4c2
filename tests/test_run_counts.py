"""Row counts per run as a stream: few state partitions, and right counts over a restart."""

from __future__ import annotations

from pathlib import Path

from starling.streaming import listings


def test_run_counts_keep_their_state_in_few_partitions(spark, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), tmp_path / "checkpoint"
    name = f"run_counts_{tmp_path.parent.name.replace('-', '_')}"
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        for label in ("20240101_000000", "20240102_000000"):
            landed = spark.createDataFrame([(label,)] * 3 + [("20240101_000000",)], "run_label string")
            landed.coalesce(1).write.mode("append").parquet(landing)
            listings.run_to_end(listings.start_run_counts(spark, landing, name, str(tmp_path / "tables"), str(checkpoint)))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert {r.run_label: r.row_count for r in spark.table(name).collect()} == {"20240101_000000": 5, "20240102_000000": 3}
    assert len([p for p in Path(checkpoint, "state", "0").iterdir() if p.name.isdigit()]) <= listings.RUN_STATE_PARTITIONS
    spark.sql(f"DROP TABLE {name}")
