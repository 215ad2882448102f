"""Table reconciliation: flatten structs, compare schemas, align rows, count differences.

These are whole-table Spark jobs. Alignment is a null-safe full outer join on the key
columns; every count is one aggregation pass over the aligned rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from outcomelab.session import local_table


def _leaves(schema: T.StructType, parents: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Leaf paths: a level's plain fields in order, then its structs, last struct first."""
    plain = [parents + (f.name,) for f in schema.fields if not isinstance(f.dataType, T.StructType)]
    structs = [f for f in schema.fields if isinstance(f.dataType, T.StructType)]
    out = list(plain)
    for f in reversed(structs):
        out += _leaves(f.dataType, parents + (f.name,))
    return out


def flatten_structs(df: DataFrame) -> DataFrame:
    """Expand nested structs into columns named ``parent_child``; arrays and maps stay whole."""
    cols = []
    for path in _leaves(df.schema):
        c = F.col(f"`{path[0]}`")
        for part in path[1:]:
            c = c.getField(part)
        cols.append(c.alias("_".join(path)))
    return df.select(*cols)


def schema_match(left: T.StructType, right: T.StructType, spark: SparkSession,
                 ignore_nullability: bool = True) -> DataFrame:
    """One row per field position comparing name, type and (optionally) nullability."""
    rows = []
    for i in range(max(len(left.fields), len(right.fields))):
        lf = left.fields[i] if i < len(left.fields) else None
        rf = right.fields[i] if i < len(right.fields) else None
        match = (lf is not None and rf is not None and lf.name == rf.name
                 and lf.dataType == rf.dataType
                 and (ignore_nullability or lf.nullable == rf.nullable))
        rows.append((i + 1,
                     lf.name if lf else None, lf.dataType.simpleString() if lf else None,
                     lf.nullable if lf else None,
                     rf.name if rf else None, rf.dataType.simpleString() if rf else None,
                     rf.nullable if rf else None, bool(match)))
    return local_table(
        spark,
        rows, "position int, name_left string, type_left string, nullable_left boolean, "
              "name_right string, type_right string, nullable_right boolean, matches boolean")


IN_LEFT, IN_RIGHT = "_in_left", "_in_right"


def _harmonise(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast columns present on both sides with different types to string on both, so
    tables with mismatched schemas can still be aligned and compared value by value."""
    ltypes = dict(left.dtypes)
    rtypes = dict(right.dtypes)
    differ = [c for c in ltypes if c in rtypes and ltypes[c] != rtypes[c]]
    if not differ:
        return left, right
    return (left.withColumns({c: F.col(f"`{c}`").cast("string") for c in differ}),
            right.withColumns({c: F.col(f"`{c}`").cast("string") for c in differ}))


def _aligned(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The null-safe full outer join plus markers telling which sides a row has."""
    left, right = _harmonise(left, right)
    l = left.select(*[F.col(f"`{c}`").alias(f"{c}_left") for c in left.columns],
                    F.lit(True).alias(IN_LEFT))
    r = right.select(*[F.col(f"`{c}`").alias(f"{c}_right") for c in right.columns],
                     F.lit(True).alias(IN_RIGHT))
    cond = None
    for k in keys:
        c = l[f"{k}_left"].eqNullSafe(r[f"{k}_right"])
        cond = c if cond is None else cond & c
    return (l.join(r, cond, "full")
            .withColumn(IN_LEFT, F.coalesce(F.col(IN_LEFT), F.lit(False)))
            .withColumn(IN_RIGHT, F.coalesce(F.col(IN_RIGHT), F.lit(False))))


def null_safe_outer_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys`` where NULL matches NULL; columns suffixed _left/_right.

    Pairs of rows with equal keys give one row each; a row without a partner gives one
    row with the other side's columns NULL.
    """
    return _aligned(left, right, keys).drop(IN_LEFT, IN_RIGHT)


def shared_columns(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list[str]:
    """Columns on both sides other than the keys, in the left table's order."""
    rset = set(right.columns)
    return [c for c in left.columns if c in rset and c not in keys]


def differs(col: str) -> Column:
    """Null-safe inequality of the two sides of an aligned column."""
    return ~F.col(f"{col}_left").eqNullSafe(F.col(f"{col}_right"))


def column_mismatch_counts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per shared non-key column: aligned rows whose values differ null-safely."""
    aligned = _aligned(left, right, keys)
    cols = shared_columns(left, right, keys)
    wide = aligned.agg(F.count(F.lit(1)).alias("_aligned"),
                       *[F.count_if(differs(c)).alias(f"_d{i}") for i, c in enumerate(cols)])
    args = ", ".join(f"'{c}', _d{i}" for i, c in enumerate(cols))
    return (wide.selectExpr(f"stack({len(cols)}, {args}) AS (column_name, differing)", "_aligned")
            .select("column_name", F.col("differing").cast("bigint"),
                    F.col("_aligned").cast("bigint").alias("aligned_rows")))


def compare_tables(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   ignore_nullability: bool = True) -> DataFrame:
    """One-row verdict: schemas, row counts, one-sided rows, duplicate keys, differences.

    A column stored with different types on the two sides is compared as text.
    """
    spark = left.sparkSession
    left, right = flatten_structs(left), flatten_structs(right)
    schemas_ok = all(r["matches"] for r in
                     schema_match(left.schema, right.schema, spark, ignore_nullability).collect())
    retyped = {c: F.col(f"`{c}`").cast("string") for c, kind in left.dtypes
               if dict(right.dtypes).get(c, kind) != kind}
    left, right = left.withColumns(retyped), right.withColumns(retyped)
    # Rows per key and side give every count but that of differing values.
    key_cols = [F.col(f"`{k}`") for k in keys]
    sides = (left.select(*key_cols, F.lit(1).alias(IN_LEFT), F.lit(0).alias(IN_RIGHT))
             .union(right.select(*key_cols, F.lit(0), F.lit(1))))
    per_key = sides.groupBy(*key_cols).agg(F.sum(IN_LEFT).alias(IN_LEFT),
                                           F.sum(IN_RIGHT).alias(IN_RIGHT))
    n_left, n_right = F.col(IN_LEFT), F.col(IN_RIGHT)

    def total(n: Column) -> Column:
        return F.coalesce(F.sum(n), F.lit(0))

    counts = per_key.agg(
        total(n_left).alias("rows_left"), total(n_right).alias("rows_right"),
        total(F.when(n_right == 0, n_left)).alias("only_left"),
        total(F.when(n_left == 0, n_right)).alias("only_right"),
        F.count_if((n_left > 1) | (n_right > 1)).alias("duplicate_keys"))
    differing = F.lit(0).cast("bigint")
    for c in shared_columns(left, right, keys):
        differing = differing + F.count_if(differs(c))
    values = _aligned(left, right, keys).agg(differing.alias("differing_values"))
    r = {**counts.collect()[0].asDict(), **values.collect()[0].asDict()}
    equal = (schemas_ok and r["rows_left"] == r["rows_right"] and r["only_left"] == 0
             and r["only_right"] == 0 and r["duplicate_keys"] == 0 and r["differing_values"] == 0)
    return local_table(
        spark,
        [(schemas_ok, r["rows_left"], r["rows_right"], r["only_left"], r["only_right"],
          r["duplicate_keys"], r["differing_values"], bool(equal))],
        "schema_match boolean, rows_left bigint, rows_right bigint, only_left bigint, "
        "only_right bigint, duplicate_keys bigint, differing_values bigint, equal boolean")


def change_log(current: DataFrame, previous: DataFrame, key: str, carry: str) -> DataFrame:
    """Records added, removed or changed between two extracts, naming changed columns."""
    aligned = _aligned(current, previous, [key])
    cols = shared_columns(current, previous, [key])
    cur, prev = F.col(IN_LEFT), F.col(IN_RIGHT)
    changed = F.filter(F.array(*[F.when(differs(c), F.lit(c)) for c in cols]),
                       lambda v: v.isNotNull())
    kind = (F.when(cur & ~prev, F.lit("added")).when(prev & ~cur, F.lit("removed"))
            .when(F.size(changed) > 0, F.lit("changed")))
    return (aligned.select(
        F.coalesce(F.col(f"{key}_left"), F.col(f"{key}_right")).alias(key),
        F.when(cur, F.col(f"{carry}_left")).otherwise(F.col(f"{carry}_right")).alias(carry),
        kind.alias("change"),
        F.when(kind == "changed", changed).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"))
        .where(F.col("change").isNotNull()))
