"""Compare generic operators with brute-force references on data with skewed keys, ties and nulls."""

import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starmart.operators import roc
from starmart.operators.lookup import lookup_join
from starmart.operators.ranking import running_totals
from starmart.sources.scratch import materialize, get_scratch_dir
from tests.compare import brute_force_auc, get_query_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    ("threshold", "is_split"), [("10MB", False), ("20k", True), ("-1", True)]
)
def test_lookup_join_matches_regular_join(spark, settings, how, threshold, is_split):
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(4000).selectExpr("id AS k", "array(string(id), NULL) AS v")
    with settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_join(df, lookup_df, "k", how)
        assert ("Union" in get_query_plan(joined_df)) == is_split
        assert Counter(map(str, joined_df.collect())) == Counter(
            map(str, df.join(lookup_df, "k", how).collect())
        )


def test_lookup_join_avoids_partition_skew_on_hot_and_null_keys(spark, settings):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END k"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1, **NO_COALESCE_CONF}):
        joined_df = lookup_join(
            df, spark.range(90_000).selectExpr("id AS k", "-id AS v"), "k"
        )
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("v"))
            .collect()
        )
    assert sum(row[1] for row in partition_stats) == 90_000
    assert max(row[1] for row in partition_stats) < 10_000


@pytest.mark.parametrize("within", [[], ["g"]])
def test_running_totals_match_sequential_sum(spark, settings, within):
    rng = random.Random(0)
    group_keys = ["a"] * 6 + ["b", None]
    rows = [
        (rng.choice(group_keys), rng.choice([5, 5, 5, -2, n]), n) for n in range(900)
    ]
    with settings(NO_COALESCE_CONF):
        result = running_totals(
            spark.createDataFrame(rows, "g string, amount long, id long"),
            order=[F.desc("amount"), "id"],
            amounts={"rank": F.lit(1), "so_far": F.col("amount")},
            within=within,
        ).collect()

    groups = defaultdict(list)
    for row in sorted(result, key=lambda row: (-row.amount, row.id)):
        groups[row.g if within else None].append(row)
    assert len(result) == len(rows)
    for group_rows in groups.values():
        for rank, row in enumerate(group_rows, start=1):
            assert (row.rank, row.rank_overall) == (rank, len(group_rows))
            assert row.so_far == sum(r.amount for r in group_rows[:rank])


def test_ranks_are_deterministic_after_shuffle_output_loss(spark, settings):
    df = spark.range(0, 50_000, 1, 8).selectExpr("hash(id) AS amount", "id")
    with settings(NO_COALESCE_CONF):
        ranked_df = running_totals(df, ["amount", "id"], {"rank": F.lit(1)})
        initial_rows = sorted(ranked_df.collect())
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sorted(ranked_df.collect()) == initial_rows
    assert [row.rank for row in initial_rows] == list(range(1, 50_001))


def test_exact_and_estimated_auc(spark, settings):
    rng = random.Random(1)
    scorers = {
        "smooth": lambda label: rng.gauss(label, 1),
        "tied": lambda label: float(rng.random() < 0.3 + 0.4 * label),
        "constant": lambda label: 0.5,
        "near zero": lambda label: 10 ** -rng.uniform(20, 200 - 60 * label),
        "near one": lambda label: 1 - rng.random() * 1e-13 / (1 + label),
    }
    rows = [
        ("tiny", 1, 0.5),
        ("tiny", 0, 0.5),
        ("tiny", 0, 0.1),
        ("tiny", 0, 0.2),
        ("one", 1, 0.3),
    ]
    for name, scorer in scorers.items():
        labels = [int(rng.random() < 0.1) for _ in range(12_000)]
        rows += [(name, label, scorer(label)) for label in labels]
    scored_df = spark.createDataFrame(rows, "model string, label int, score double")

    with settings(NO_COALESCE_CONF):
        exact = {
            row.model: row.auc
            for row in roc.exact_auc(scored_df, ["model"], "score").collect()
        }
        estimates = roc.estimated_auc(scored_df, ["model"], "score").collect()
    assert len(estimates) == len(exact) == len(scorers) + 2
    for name, row_count, estimate in estimates:
        labels, scores = zip(
            *((label, score) for model, label, score in rows if model == name)
        )
        assert row_count == len(labels)
        if name == "one":
            assert exact[name] is estimate is None
        else:
            assert exact[name] == pytest.approx(
                brute_force_auc(labels, scores), abs=1e-12
            )
            assert estimate == pytest.approx(exact[name], abs=0.002)


def test_materialize_uses_reliable_checkpoint(spark):
    lineage = materialize(spark.range(5))._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage


@pytest.mark.parametrize("configured", ["hdfs:///shared", None])
def test_scratch_dir_has_no_local_fallback_on_cluster(configured):
    checkpoint_dirs = [None]
    mock_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": configured},
        sparkContext=SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        ),
    )
    if configured:
        assert get_scratch_dir(mock_spark) == configured
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_scratch_dir(mock_spark)
