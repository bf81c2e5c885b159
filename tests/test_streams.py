"""What the alert streams keep between their batches."""

from showmetrics.streaming.alerts import start_error_rate_alerts

PARTITIONS = "spark.sql.shuffle.partitions"


def test_state_has_no_more_partitions_than_the_cores_can_use(spark, tmp_path):
    usual = spark.conf.get(PARTITIONS)
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("logs", "alerts", "checkpoint"))
    # a log line made up for this test
    line = "'[metric] request route=/a method=GET status=500 duration_ms=3' message"
    spark.sql(f"select timestamp'2024-01-01' ts, timestamp'2024-01-01' ingested_at, {line}").write.parquet(landing)
    spark.conf.set(PARTITIONS, "60")
    try:
        start_error_rate_alerts(spark, landing, sink, checkpoint).awaitTermination()
        assert spark.conf.get(PARTITIONS) == "60"
    finally:
        spark.conf.set(PARTITIONS, usual)
    assert len(list((tmp_path / "checkpoint/state/0").glob("[0-9]*"))) == 24
