"""The versioned table store: what a write computes and what a commit reads."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelspark.session import new_work_dir
from panelspark.sources.table_store import TableSpec, TableStore, new_version_id, upsert_rows

NUMBERS = TableSpec(
    name="numbers",
    schema=StructType([StructField("id", LongType(), False), StructField("kind", StringType(), True)]),
    keys=("id",),
    partition_col="part",
    partition_sql="cast(id % 3 as string)",
)


def test_rows_are_computed_once_when_they_are_staged(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def kind(n: int) -> str:
        seen.add(1)
        return str(n % 2)

    store = TableStore(spark, new_work_dir(spark, "test_store"))
    version = new_version_id()
    rows = spark.range(600).withColumn("kind", kind("id"))
    store.commit(version, [store.stage(NUMBERS, rows, version, parts=["0", "1", "2"])])
    assert seen.value == 600
    assert store.read(NUMBERS).where("kind = cast(id % 2 as string)").count() == 600


def test_known_commits_are_not_read_again(spark):
    store = TableStore(spark, new_work_dir(spark, "test_store"))
    store.create_if_absent([NUMBERS])
    store.commits()
    store.commit(new_version_id(), [], tag=4)
    known = store._log
    assert known is not None and store.last_tag() == 4
    assert sorted(map(str, known)) == sorted(map(str, TableStore(spark, store.root).commits()))


def test_first_rows_of_a_table_are_not_joined_with_earlier_ones(spark):
    store = TableStore(spark, new_work_dir(spark, "test_first_rows"))
    store.create_if_absent([NUMBERS])
    merged = upsert_rows(store.read(NUMBERS), spark.range(5).selectExpr("id", "'a' AS kind"), ["id"])
    assert "Join" not in merged._jdf.queryExecution().optimizedPlan().toString()
    assert merged.count() == 5
