"""Skew-safe joins, ranks and medians match Spark's built-ins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    median,
    rank,
    spark_partition_id,
)

from greenledger.operators.joins import find_new_rows, skew_join
from greenledger.operators.ranking import exact_median, latest_per_key, rank_rows, top_k
from greenledger.operators.sizing import get_conf_bytes
from greenledger.plans.trees.tables import (
    PACKED_TAXA_SCHEMA,
    clean_trees,
    locate_municipalities,
    read_gazetteer,
    read_grid_trees,
    unpack_taxa,
)
from tests.odd_rows import tree
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    write_raw_tables,
)

ROWS = 6000


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return a DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    key = expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id % 997 END")
    value = expr(
        "CASE WHEN id % 11 > 0 THEN double(if(id % 4 = 0, 5, pmod(hash(id), 2000) - 50)) END"
    )
    return cluster.range(0, ROWS, numPartitions=8).select(
        key.alias("key"), "id", value.alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cluster, skewed, how):
    lookup = create_df(
        cluster,
        "key long, tag string",
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")],
    )
    joined = skew_join(skewed, lookup, "key", how)
    assert "_tile" in get_physical_plan(joined)
    assert_same_rows(joined, skewed.join(lookup, "key", how))


@pytest.mark.parametrize("many_to_many", [False, True])
def test_skew_join_normalizes_signed_zero_and_nan_keys(cluster, many_to_many):
    key_expr = "element_at(array(0D, -0D, double('NaN'), 1.5D), int(id % 4) + 1) AS key"
    lookup = create_df(
        cluster, "key double, tag string", [(-0.0, "zero"), (float("nan"), "nan")]
    )
    for num_rows in (8, ROWS):
        df = (
            cluster.range(num_rows)
            .selectExpr(key_expr)
            .union(cluster.range(ROWS).selectExpr("2D"))
        )
        joined = skew_join(df, lookup, "key", many_to_many=many_to_many)
        assert_same_rows(
            joined.groupBy("tag").count(),
            [("zero", num_rows // 2), ("nan", num_rows // 4)],
        )


@pytest.mark.parametrize("many_to_many", [False, True])
def test_skew_join_preserves_columns_that_collide_with_internal_names(
    cluster, skewed, many_to_many
):
    df = skewed.toDF("_key", "_Tile", "_down")
    lookup = create_df(cluster, "_key long, _matched string", [(0, "a")])
    joined = skew_join(df, lookup, "_key", "left", many_to_many=many_to_many)
    expected = df.join(lookup, "_key", "left")
    assert joined.columns == expected.columns
    assert_same_rows(joined, expected)


def test_null_safe_join_matches_nulls(cluster, skewed):
    lookup = create_df(cluster, "key long, tag string", [(0, "a"), (None, "d")])
    expected = skewed.join(lookup, skewed.key.eqNullSafe(lookup.key), "left").drop(
        lookup.key
    )
    assert_same_rows(skew_join(skewed, lookup, "key", "left", null_safe=True), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_matches_plain_join(cluster, how):
    df = cluster.range(0, 1500, numPartitions=5).selectExpr(
        "if(id % 2 = 0, 7, nullif(id, 3)) AS key", "id"
    )
    # Key 1 fills one partition of the lookup and is absent from the others, so some of its slices are empty.
    lookup = cluster.range(0, 3000, numPartitions=3).selectExpr(
        "if(id < 1000, 1, id % 500) AS key", "id AS other"
    )
    assert_same_rows(
        skew_join(df, lookup, "key", how, many_to_many=True),
        df.join(lookup, "key", how),
    )


@pytest.mark.parametrize("hot_side", ["rows", "lookup"])
def test_skew_join_distributes_hot_key_across_tasks(cluster, hot_side):
    skewed_df = cluster.range(0, 50_000, numPartitions=8).selectExpr(
        "if(id % 5 < 4, 0, id) AS key"
    )
    unique_df = cluster.range(50_000).toDF("key")
    sides = (skewed_df, unique_df) if hot_side == "rows" else (unique_df, skewed_df)
    joined = skew_join(*sides, "key", many_to_many=True)
    hot_key_counts = joined.groupBy(spark_partition_id()).agg(count_if(expr("key = 0")))
    shares = [row[1] / 40_000 for row in hot_key_counts.collect()]
    assert sum(shares) == pytest.approx(1)
    assert max(shares) <= 1.5 / 4


def test_skew_join_broadcasts_only_small_lookups(spark):
    df = spark.range(3_000_000).selectExpr("id % 10 AS key")
    small_lookup = (
        spark.range(5000)
        .toDF("key")
        .join(spark.range(5000).selectExpr("id AS key", "id AS tag"), "key")
    )
    assert "SortMergeJoin" not in get_physical_plan(
        skew_join(df, small_lookup, "key", "left")
    )
    assert "_tile" in get_physical_plan(
        skew_join(df, spark.range(10**9).toDF("key"), "key", "left")
    )


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("512", 512), ("512b", 512), ("10m", 10 << 20), ("1GB", 1 << 30)],
)
def test_get_conf_bytes_parses_size_units(spark, text, size):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", text)
    assert (
        get_conf_bytes(session.range(1), "spark.sql.autoBroadcastJoinThreshold") == size
    )


@pytest.mark.parametrize("known_rows", [10, 2_000_000])
def test_find_new_rows_matches_subtract(spark, known_rows):
    incoming_df = create_df(
        spark,
        "id long, tag string",
        [(1, None), (1, ""), (2, "a"), (-1, "a"), (-1, "a"), (None, None)],
    )
    existing_df = spark.range(known_rows).selectExpr(
        "id", "if(id = 1, NULL, 'a') AS tag"
    )
    new_df = find_new_rows(incoming_df, existing_df)
    assert ("xxhash64" in get_physical_plan(new_df)) == (known_rows > 10)
    assert_same_rows(new_df, [(1, ""), (-1, "a"), (None, None)])


@pytest.mark.parametrize(("by", "descending"), [([], False), (["key"], True)])
def test_rank_rows_matches_window_rank(skewed, by, descending):
    window = Window.partitionBy(*by)
    order = desc_nulls_last("value") if descending else asc_nulls_last("value")
    expected = skewed.select(
        "*", rank().over(window.orderBy(order)), F.count("*").over(window)
    )
    assert_same_rows(rank_rows(skewed, ["value"], by, descending), expected)


def test_exact_median_matches_builtin(skewed):
    expected = skewed.dropna(subset="value").groupBy("key").agg(median("value"))
    assert_same_rows(exact_median(skewed, "value", ["key"]), expected)


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(0, 30, numPartitions=3).selectExpr("id % 2 AS parity", "id")
    overall, grouped = (
        top_k(df, 2, [desc("id")], group_cols) for group_cols in ([], ["parity"])
    )
    assert "TakeOrderedAndProject" in get_physical_plan(overall)
    assert "row_number(), 2, Partial" in get_physical_plan(grouped)
    assert_same_rows(overall, [(1, 29, 1), (0, 28, 2)])
    assert_same_rows(grouped, [(1, 29, 1), (1, 27, 2), (0, 28, 1), (0, 26, 2)])


def test_latest_per_key_treats_null_as_smallest(spark):
    rows = [(1, "a", 9), (2, "a", None), (2, None, None), (2, None, -1)]
    df = create_df(spark, "at int, key string, amount int", rows)
    assert_same_rows(
        latest_per_key(df, ["key"], ["at", "amount"]), [(2, "a", None), (2, None, -1)]
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_clean_trees_balances_fan_out_of_colocated_hot_key(spark, tmp_path, broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", "10m" if broadcast else "-1"
    )
    codes = ["HOT"] * 1000 + [str(number) for number in range(40_000)]
    raw_dir = write_raw_tables(
        tmp_path / "in", tree_register=[tree(code) for code in codes]
    )
    packed_taxa = create_df(
        session,
        PACKED_TAXA_SCHEMA.toDDL(),
        [(code, "", "", "dub", "Quercus", "1", 1) for code in codes],
    )
    unpack_taxa(packed_taxa).coalesce(1).write.parquet(str(tmp_path / "taxa"))

    taxa = session.read.parquet(str(tmp_path / "taxa"))
    towns = locate_municipalities(*read_gazetteer(session, raw_dir))
    joined = clean_trees(read_grid_trees(session, raw_dir), taxa, towns)
    row_counts = [
        count for _, count in collect_rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(row_counts) == 1000**2 + 40_000
    assert max(row_counts) <= 1.5 * sum(row_counts) / 8
