"""Tests for the results and shuffle behavior of joins with inputs too large to broadcast."""

from pyspark.sql import functions as F

from quayside.llm.joins import measured, salted_join, bloom_prefilter, anti_join
from quayside.scratch import Scratch
from tests.llm.corpus import sorted_rows


def keys(spark, end, step=1):
    return spark.range(0, end, step, 4).selectExpr("id AS key")


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(
    spark, nothing_is_small
):
    lookup_keys = measured(keys(spark, 100_000, 20), Scratch(spark))
    retained_keys = {
        row.key
        for row in bloom_prefilter(keys(spark, 100_000), lookup_keys, "key").collect()
    }
    assert retained_keys >= set(range(0, 100_000, 20))
    assert len(retained_keys) < 5_100


def test_salted_join_spreads_hot_key_across_partitions(
    spark, nothing_is_small, settings
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    skewed_df = spark.range(0, 3_000, 1, 4).selectExpr(
        "IF(id < 2700, 0, nullif(id, 2999)) AS key", "id"
    )
    lookup_df = keys(spark, 3_000, 2).withColumn("half", F.col("key") / 2)
    scratch = Scratch(spark)
    joined_df = salted_join(skewed_df, measured(lookup_df, scratch), "key", scratch)
    assert sorted_rows(joined_df.collect()) == sorted_rows(
        skewed_df.join(lookup_df, "key").collect()
    )
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 2_700 / 2


def test_anti_join_with_few_keys_scans_once_without_shuffle(spark, capsys):
    result_df = anti_join(
        spark.range(10), F.col("id"), keys(spark, 10, 2), Scratch(spark)
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Range ("), plan.count("Exchange hashpartitioning")) == (1, 0)
    assert sorted(row.id for row in result_df.collect()) == [1, 3, 5, 7, 9]
