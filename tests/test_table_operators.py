"""Test the cleaning, reshaping and audit operators on small DataFrames with known results."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from greenledger.operators import audit, cleaning, reshape
from tests.support import assert_same_rows, create_df


def test_normalize_text_skips_non_string_and_excluded_columns(spark):
    df = create_df(
        spark, "a string, b string, c string, n int", [(" ž ", " ž ", " ž ", 1)]
    )
    assert_same_rows(
        cleaning.normalize_text(df, trim_only=["b"], untouched=["c"]),
        [("Ž", "ž", " ž ", 1)],
    )


def test_update_where_uses_pre_update_values(spark):
    df = create_df(spark, "a int, b int", [(2, 1), (1, 2), (None, 3)])
    swapped_df = cleaning.update_where(
        df, col("a") > col("b"), {"a": col("b"), "b": col("a")}
    )
    assert_same_rows(swapped_df, [(1, 2), (1, 2), (None, 3)])


def test_delete_where_keeps_rows_when_predicate_is_null(spark):
    df = create_df(spark, "kod string", [("COUNT:",), ("1",), (None,)])
    assert_same_rows(
        cleaning.delete_where(df, col("kod") == "COUNT:"), [("1",), (None,)]
    )


def test_zip_explode_truncates_to_shortest_list(spark):
    df = create_df(
        spark,
        "id int, a string, b string",
        [(1, "a| b |c", "x|y"), (2, "", "x|y"), (3, None, "x")],
    )
    assert_same_rows(
        reshape.zip_explode(df, ["a", "b"], "|"),
        [(1, "a", "x"), (1, "b", "y"), (2, "", "x")],
    )


def test_pivot_sum_keeps_keys_without_matching_pivot_values(spark):
    rows = [
        ("p", "CO", 1.0),
        ("p", "CO", 2.0),
        ("p", "N.O", None),
        ("q", "other", 5.0),
        (None, None, 7.0),
    ]
    long_df = create_df(spark, "key string, label string, amount double", rows)
    wide_df = reshape.pivot_sum(
        long_df, ["key"], "label", "amount", {"co": "CO", "no": "N.O"}
    )
    assert wide_df.columns == ["key", "co", "no"]
    assert_same_rows(wide_df, [("p", 3.0, None), ("q", None, None), (None, None, None)])


def test_subtotals_distinguishes_null_key_from_grand_total(spark):
    df = create_df(spark, "a string, n long", [(None, 1), ("x", 2)])
    totals_df = reshape.subtotals(df, {"A": ["a"], "ALL": []}, F.sum("n").alias("n"))
    assert_same_rows(totals_df, [("A", None, 1), ("A", "x", 2), ("ALL", None, 3)])


def test_audit_reports_invalid_keys_and_duplicate_rows(spark):
    keys = [("a", "1"), ("a", "1"), ("a", "1 "), (" ", "2"), ("b", None), ("b", None)]
    df = create_df(spark, "x string, y string", keys)
    assert_same_rows(audit.key_audit(df, ["x", "y"]), [(6, 3, 2, 1, 2, False)])
    assert_same_rows(
        audit.find_invalid_keys(df, ["x", "y"]),
        [("a", "1", 2), (" ", "2", 1), ("b", None, 2)],
    )
    assert_same_rows(audit.duplicate_rows(df, ["y", "x"]), [("a", "1"), ("a", "1")])


def test_diff_selections_matches_symmetric_difference(spark):
    rows = [
        ("both", 1),
        ("both", 2),
        ("left", 1),
        ("left", 1),
        (None, 1),
        (None, 2),
        ("", 2),
        ("neither", None),
    ]
    df = create_df(spark, "value string, side_number int", rows)
    selections = {"L": col("side_number") == 1, "R": col("side_number") == 2}
    left_df, right_df = (
        df.filter(predicate).select("value") for predicate in selections.values()
    )
    expected_df = reshape.stack_tables(
        {"L": left_df.subtract(right_df), "R": right_df.subtract(left_df)}
    )
    assert_same_rows(expected_df, [("L", "left"), ("R", "")])
    assert_same_rows(audit.diff_selections(df, ["value"], selections), expected_df)


def test_frequent_values_finds_heavy_hitters_in_long_tailed_data(spark):
    value_expr = expr(
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 101 = 1 THEN 'rare' WHEN id % 3 > 0 THEN string(id) END"
    )
    df = spark.range(0, 20_000, numPartitions=5).select(value_expr.alias("v"))
    assert_same_rows(audit.frequent_values(df, ["v"], 0.01), [("v", "", 200, 20_000)])
