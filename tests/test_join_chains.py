"""Tiled joins and outer join chains match Spark's plain joins and balance rows across tasks."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, spark_partition_id

from greenledger.operators.join_chains import (
    Lookup,
    profile_fan_out,
    check_fan_out,
    left_join_chain,
    unmatched_lookup_rows,
)
from greenledger.operators.joins import skew_join
from greenledger.operators.tiled_joins import tiled_join
from greenledger.plans.refresh import full_refresh
from greenledger.plans.trees.audits import (
    multiplied_tree_objects,
    species_without_object,
)
from greenledger.plans.trees.jobs import trees_clean
from greenledger.plans.trees.tables import PACKED_TAXA_SCHEMA
from greenledger.sources.csv_files import csv_sink
from greenledger.sources.store import DataCheckError
from tests.odd_rows import at, make_detail_page, make_listing_page, tree
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    write_raw_tables,
)

# Maximum ratio of any task's output row count to the mean across tasks.
MAX_SKEW_RATIO = 1.5


def create_session(spark, num_partitions: int, broadcast: bool = False):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", "10m" if broadcast else "-1"
    )
    return session


def assert_balanced(
    row_counts: list[int], num_partitions: int, expected_total: int
) -> None:
    assert sum(row_counts) == expected_total
    assert max(row_counts) <= MAX_SKEW_RATIO * expected_total / num_partitions


def checksum(df) -> tuple:
    return tuple(df.agg(F.count("*"), F.sum(F.hash(*df.columns))).first())


@pytest.mark.parametrize("hot_side", ["rows", "lookup"])
@pytest.mark.parametrize(("stored_in", "tasks"), [(1, 7), (4, 4), (16, 12)])
def test_tiled_join_balances_hot_key_on_one_side(spark, hot_side, stored_in, tasks):
    session = create_session(spark, tasks)
    skewed_df = session.range(0, 50_000, numPartitions=stored_in).selectExpr(
        "if(id % 5 < 4, 0, id) AS key"
    )
    unique_df = session.range(50_000).toDF("key")
    joined = tiled_join(
        *((skewed_df, unique_df) if hot_side == "rows" else (unique_df, skewed_df)),
        ["key"],
        "inner",
    )
    partition_stats = joined.groupBy(spark_partition_id()).agg(
        F.count("*"), count_if(expr("key = 0"))
    )
    _, row_counts, hot_key_counts = zip(*collect_rows(partition_stats))
    assert_balanced(row_counts, tasks, 50_000)
    assert_balanced(hot_key_counts, tasks, 40_000)


@pytest.mark.parametrize(
    ("key", "broadcast"),
    [
        ("if(id < 1000, 0, id)", False),
        ("if(id % 3 = 0, 0, id)", True),
        ("floor(log2(id + 1))", False),
        ("id % 40", False),
    ],
    ids=["stored together", "small lookup", "halving sizes", "as many keys as tiles"],
)
def test_tiled_join_balances_hot_keys_on_both_sides(spark, key, broadcast):
    session = create_session(spark, 16, broadcast)
    df, lookup = (
        session.range(0, 3000, numPartitions=3).selectExpr(
            f"{key} AS key", f"id AS {alias}"
        )
        for alias in "ab"
    )
    joined = tiled_join(df, lookup, ["key"], "left")
    expected = df.join(lookup, "key", "left")
    partition_stats = joined.groupBy(spark_partition_id()).agg(
        F.count("*"), F.sum(F.hash(*joined.columns))
    )
    _, row_counts, hash_sums = zip(*collect_rows(partition_stats))
    assert (sum(row_counts), sum(hash_sums)) == checksum(expected)
    assert_balanced(row_counts, 16, sum(row_counts))
    assert "hashpartitioning" not in get_physical_plan(joined)


def test_tiled_join_balances_unmatched_rows_without_duplicating_them(spark):
    session = create_session(spark, 8)
    df = session.range(30_000).selectExpr(
        "int(CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END) AS key", "'x' AS kind"
    )
    lookup = session.range(30_000).selectExpr("id AS key", "'x' AS kind", "id AS found")
    joined = tiled_join(df, lookup, ["key", "kind"], "left")
    _, row_counts, match_counts = zip(
        *collect_rows(
            joined.groupBy(spark_partition_id()).agg(F.count("*"), F.count("found"))
        )
    )
    assert_balanced(row_counts, 8, 30_000)
    assert sum(match_counts) == 10_000


def test_tiled_join_preserves_null_key_rows_when_lookup_has_many_nulls(cluster):
    df, lookup = (
        cluster.range(600).selectExpr(
            "if(id % 3 = 0, id, NULL) AS key", f"id AS {alias}"
        )
        for alias in "ab"
    )
    assert_same_rows(
        tiled_join(df, lookup, ["key"], "left"), df.join(lookup, "key", "left")
    )


@pytest.mark.parametrize(
    ("key", "how", "stored_in"),
    [
        ("if(id % 3 = 0, 0, id)", "left", 1),
        ("if(id % 5 < 4, 0, id)", "inner", 16),
        ("int(log2(id + 1))", "left_semi", 4),
        ("if(id % 2 = 0, NULL, -id)", "left_anti", 8),
    ],
    ids=["a third", "four fifths", "halving sizes of a narrower type", "nulls"],
)
def test_skew_join_balances_hot_keys_against_unique_lookup(spark, key, how, stored_in):
    session = create_session(spark, 32)
    df = session.range(0, 200_000, numPartitions=stored_in).selectExpr(f"{key} AS key")
    joined = skew_join(df, session.range(200_000).toDF("key"), "key", how)
    assert_balanced(
        [
            count
            for _, count in collect_rows(joined.groupBy(spark_partition_id()).count())
        ],
        32,
        200_000,
    )


def test_skew_join_uses_plain_join_without_hot_keys(spark):
    df = create_session(spark, 4).range(500_000).toDF("key")
    joined = skew_join(df, df.filter("key % 2 = 0"), "key")
    assert "_tile" not in get_physical_plan(joined)
    assert joined.count() == 250_000


def test_join_chain_balances_partitions_at_every_step(spark):
    session = create_session(spark, 24)
    trees = session.range(120_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS town", "if(id % 3 = 1, 1, id) AS kod"
    )
    towns = session.range(120_000).selectExpr("id AS town", "id % 14 AS region")
    species = session.range(120_004).selectExpr(
        "if(id < 120000, id, 1) AS kod", "id AS name"
    )
    lookups = [
        Lookup("towns", towns, ["town"]),
        Lookup("species", species, ["kod"], fans_out=True),
    ]
    for num_steps, expected_total in ((1, 120_000), (2, 280_000)):
        partition_counts = (
            left_join_chain(trees, lookups[:num_steps])
            .groupBy(spark_partition_id())
            .agg(F.count("region"))
        )
        assert_balanced(
            [count for _, count in collect_rows(partition_counts)], 24, expected_total
        )


def make_small_join_chain(session) -> tuple:
    trees = create_df(
        session,
        "id int, kod string, town string",
        [(1, "a", "T"), (2, "a", "U"), (3, "b", "T"), (4,), (4,)],
    )
    towns = create_df(
        session,
        "town string, district string",
        [("T", "north"), ("T", "south"), (None, "nowhere")],
    )
    species = create_df(
        session,
        "kod string, name string",
        [("a", "oak"), ("a", "elm"), ("a", "elm"), ("c", "yew")],
    )
    return trees, [
        Lookup("towns", towns, ["town"]),
        Lookup("species", species, ["kod"], fans_out=True),
    ]


def test_join_chain_matches_plain_left_joins(cluster):
    trees, lookups = make_small_join_chain(cluster)
    lookups.append(
        Lookup(
            "districts",
            create_df(cluster, "district string, seat string", [("north", "N")]),
            ["district"],
        )
    )
    chained = left_join_chain(trees, lookups)
    expected = trees
    for lookup in lookups:
        expected = expected.join(lookup.table, lookup.keys, "left")
    assert chained.columns == ["id", "kod", "town", "district", "name", "seat"]
    assert_same_rows(chained, expected.select(*chained.columns))


def test_join_chain_rejects_column_name_collisions(spark):
    trees, _ = make_small_join_chain(spark)
    with pytest.raises(ValueError, match="'id'"):
        left_join_chain(
            trees, [Lookup("twin", trees.selectExpr("kod", "id AS ID"), ["kod"])]
        )


def test_profile_fan_out_returns_expected_counts(spark):
    assert_same_rows(
        profile_fan_out(*make_small_join_chain(spark)),
        [(1, "towns", 5, 3, 2, 2, 7), (2, "species", 7, 4, 3, 3, 13)],
    )


def test_profile_fan_out_does_not_materialize_joined_rows(spark):
    single_key_df = spark.range(10**6).selectExpr("0 AS key")
    profile = profile_fan_out(
        single_key_df,
        [Lookup(name, single_key_df, ["key"]) for name in ("first", "second")],
    )
    assert_same_rows(profile.select("rows_out"), [(10**12,), (10**18,)])


def test_unmatched_lookup_rows_returns_rows_dropped_by_join(cluster):
    trees, (towns, species) = make_small_join_chain(cluster)
    assert_same_rows(unmatched_lookup_rows(trees, towns), [(None, "nowhere")])
    assert_same_rows(unmatched_lookup_rows(trees, species), [("c", "yew")])
    assert_same_rows(unmatched_lookup_rows(trees.limit(0), species), species.table)


def test_check_fan_out_enforces_growth_limit(spark):
    trees, lookups = make_small_join_chain(spark)
    check_fan_out(trees, lookups, 13 / 5)
    check_fan_out(trees.limit(0), lookups, 1)
    with pytest.raises(
        DataCheckError,
        match="13 rows of 5.*'town': 'T', 'kod': 'a'.*'towns': 2, 'species': 3",
    ):
        check_fan_out(trees, lookups, 2.5)
    for invalid_limit in (0.5, float("nan")):
        with pytest.raises(ValueError):
            check_fan_out(trees, lookups, invalid_limit)


def test_check_fan_out_rejects_row_counts_that_overflow_64_bits(spark):
    single_key_df = spark.range(10**5).selectExpr("0 AS key")
    with pytest.raises(DataCheckError, match=f"{10**20:,} rows"):
        check_fan_out(
            single_key_df, [Lookup(name, single_key_df, ["key"]) for name in "abc"], 100
        )


@pytest.mark.parametrize("job", [trees_clean, full_refresh])
def test_existing_tree_table_is_preserved_when_fan_out_check_fails(
    spark, tmp_path, job
):
    raw_dir = write_raw_tables(
        tmp_path / "in",
        tree_register=[
            tree("alone"),
            tree("placed", obec_s_rozsirenou_pusobnosti="TOWN"),
        ],
        municipalities=[("key", "TOWN")],
        municipality_points=[("key", "50", "15")] * 9,
    )
    table_path = str(tmp_path / "out" / "trees_clean")
    spark.range(3).write.parquet(table_path)
    with pytest.raises(DataCheckError, match="10 rows of 2.*PLACED"):
        job(spark, raw_dir, str(tmp_path / "out"), max_growth=4)
    assert spark.read.parquet(table_path).count() == 3
    job(spark, raw_dir, str(tmp_path / "out"), max_growth=5)
    assert spark.read.parquet(table_path).count() == 10


@pytest.mark.parametrize("broadcast", [True, False])
def test_trees_clean_writes_balanced_files_with_hot_key(spark, tmp_path, broadcast):
    session = create_session(spark, 8, broadcast)
    codes = ["HOT"] * 500 + [str(number) for number in range(1000)]
    raw_dir = write_raw_tables(
        tmp_path / "in", tree_register=[tree(code) for code in codes]
    )
    packed_taxa = create_df(
        session,
        PACKED_TAXA_SCHEMA.toDDL(),
        [(code, "", "", "dub", "Quercus", "1", 1) for code in codes],
    )
    csv_sink(packed_taxa, str(tmp_path / "taxa"))
    trees_clean(
        session, raw_dir, str(tmp_path / "out"), taxa_csv=str(tmp_path / "taxa")
    )
    row_counts = [
        pq.read_metadata(part).num_rows
        for part in tmp_path.glob("out/trees_clean/part-*")
    ]
    assert_balanced(row_counts, 8, 500**2 + 1000)


def test_multiplied_tree_objects_returns_expected_rows(spark, tmp_path):
    town = {"obec_s_rozsirenou_pusobnosti": "TOWN"}
    raw_dir = write_raw_tables(
        tmp_path,
        tree_register=[
            tree("once"),
            tree("twice", **town),
            tree(" twice"),
            tree("placed", **town),
            *[tree(None)] * 2,
        ],
        municipalities=[("key", "TOWN")],
        municipality_points=[("key", "50", "15")] * 3,
    )
    assert_same_rows(
        multiplied_tree_objects(spark, raw_dir),
        [("TWICE", 2, 0, 3, 4), ("PLACED", 1, 0, 3, 3)],
    )


def test_species_without_object_returns_expected_rows(spark, tmp_path):
    objects = [
        (code, str(web_id), "Alej", "5")
        for web_id, code in enumerate(["A1", "a1", "B2", "B2", ""])
    ]
    detail_page = make_detail_page(("dub", "Quercus", "2"), ("tis", "Taxus", "3"))
    pages = [
        (1, "listing", "1", at(1), make_listing_page(*objects)),
        (2, "detail", "2", at(1), detail_page),
    ]
    raw_dir = write_raw_tables(
        tmp_path, tree_register=[tree("a1"), tree("A1"), tree(None)], tree_pages=pages
    )
    expected = [
        ("a1", "1", 1, None, "OTHER_SPELLING"),
        ("B2", "2", 2, 5, "NOT_REGISTERED"),
        ("B2", "3", 1, None, "NOT_REGISTERED"),
        ("", "4", 1, None, "NO_CODE"),
    ]
    assert_same_rows(species_without_object(spark, raw_dir).drop("nazev"), expected)
