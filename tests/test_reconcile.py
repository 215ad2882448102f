"""Reconciliation operators on small hand-built tables."""

from outcomelab.operators import reconcile as RC


def test_flatten_order_plain_first_then_structs_last_first(spark):
    df = spark.createDataFrame(
        [((1,), 7, (2, (3,)))],
        "a struct<x:int>, id bigint, b struct<y:int, c:struct<z:int>>")
    flat = RC.flatten_structs(df)
    assert flat.columns == ["id", "b_y", "b_c_z", "a_x"]
    assert tuple(flat.first()) == (7, 2, 3, 1)


def test_flatten_null_struct_gives_null_leaves(spark):
    df = spark.createDataFrame([(1, None)], "id bigint, s struct<p:int, q:struct<r:int>>")
    assert tuple(RC.flatten_structs(df).first()) == (1, None, None)


def _verdict(spark, left, right, lschema="id bigint, v string", rschema=None):
    l = spark.createDataFrame(left, lschema)
    r = spark.createDataFrame(right, rschema or lschema)
    return RC.compare_tables(l, r, ["id"]).first()


def test_compare_equal_cases(spark):
    assert _verdict(spark, [(1, "a"), (None, "b")], [(None, "b"), (1, "a")])["equal"]
    assert _verdict(spark, [], [])["equal"]
    assert _verdict(spark, [(1, None)], [(1, None)])["equal"]


def test_compare_differences(spark):
    v = _verdict(spark, [(1, "a")], [(1, None)])
    assert not v["equal"] and v["differing_values"] == 1
    v = _verdict(spark, [(1, "a"), (2, "b")], [(1, "a")])
    assert not v["equal"] and v["only_left"] == 1 and v["rows_left"] == 2
    v = _verdict(spark, [(1, "a")], [("a", 1)], rschema="v string, id bigint")
    assert not v["equal"] and not v["schema_match"]
    v = _verdict(spark, [(1, "a")], [(1, 1)], rschema="id bigint, v int")
    assert not v["schema_match"]
    v = _verdict(spark, [(1, "a"), (1, "a")], [(1, "a"), (1, "a")])
    assert not v["equal"] and v["duplicate_keys"] == 1


def test_schema_match_nullability_option(spark):
    from pyspark.sql import types as T
    a = T.StructType([T.StructField("id", T.LongType(), False)])
    b = T.StructType([T.StructField("id", T.LongType(), True), T.StructField("x", T.StringType())])
    rows = RC.schema_match(a, b, spark).collect()
    assert [r["matches"] for r in rows] == [True, False]
    assert rows[1]["name_left"] is None and rows[1]["type_right"] == "string"
    strict = RC.schema_match(a, b, spark, ignore_nullability=False).collect()
    assert strict[0]["matches"] is False


def test_mismatch_counts_and_change_log(spark):
    cur = spark.createDataFrame([(1, "a", 10), (2, "b", None), (3, "c", 30)],
                                "id bigint, s string, n int")
    prev = spark.createDataFrame([(1, "a", 10), (2, "B", None), (4, "d", 40)],
                                 "id bigint, s string, n int")
    counts = {r["column_name"]: (r["differing"], r["aligned_rows"])
              for r in RC.column_mismatch_counts(cur, prev, ["id"]).collect()}
    assert counts == {"s": (3, 4), "n": (2, 4)}
    log = {r["id"]: (r["change"], r["changed_columns"]) for r in
           RC.change_log(cur, prev, "id", "s").collect()}
    assert log == {2: ("changed", ["s"]), 3: ("added", []), 4: ("removed", [])}
