"""Shuffles that are dealt to more tasks the more rows there are."""

from clinlake import session


def test_more_rows_get_more_partitions_and_the_setting_returns(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    path = f"{scratch}/sized_shuffles"
    spark.range(2000).write.parquet(path)
    stored, key = spark.read.parquet(path), "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with session.sized_shuffles(spark, stored, stored):
        assert spark.conf.get(key) == "41"
    with session.sized_shuffles(spark, stored.limit(0)):
        assert spark.conf.get(key) == before
    assert spark.conf.get(key) == before
