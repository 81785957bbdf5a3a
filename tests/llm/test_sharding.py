from pyspark.sql import functions as F

from budgetry.llm.sharding import shard_by_bytes


def test_contiguous_balanced_and_gapless(spark):
    rows = spark.range(5000, numPartitions=7).select("id", (F.col("id") % 97 + 16).alias("size"))
    out = sorted((r.id, r.size, r.shard, r.slot) for r in shard_by_bytes(rows, F.col("size"), 40).collect())
    assert len(out) == 5000
    assert [s for _, _, s, _ in out] == sorted(s for _, _, s, _ in out)  # input order is kept
    total = sum(r[1] for r in out)
    for shard in range(40):
        own = [r for r in out if r[2] == shard]
        assert [r[3] for r in own] == list(range(len(own)))
        assert abs(sum(r[1] for r in own) - total / 40) < 2 * 112


def test_odd_documents(odd_documents):
    size = F.octet_length("text")
    out = shard_by_bytes(odd_documents.drop("text").withColumn("size", F.lit(None).cast("long")), F.col("size"), 3)
    assert sorted(r.slot for r in out.where("shard = 0").collect()) == list(range(out.where("shard = 0").count()))
    assert out.count() == odd_documents.count()
    assert shard_by_bytes(odd_documents, size, 3).select("shard").distinct().count() >= 1


def test_empty_table(no_documents):
    assert shard_by_bytes(no_documents, F.lit(1), 40).count() == 0
