"""Named-table store: refuse, overwrite, name forms, reuse of stored samples."""

import time
import uuid

import pytest

from outcomelab.operators.segments import Segment
from outcomelab.plans import study as ST
from outcomelab.sources import tables
from outcomelab.sources.tables import (TableExistsError, recover_table, save_table,
                                       table_exists)


def test_save_refuses_then_overwrites(spark):
    db = ST.store_database(spark)
    name = f"t_{uuid.uuid4().hex[:8]}"
    first = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    got = save_table(first, db, name)
    assert sorted(r[0] for r in got.collect()) == [1, 1, 2]
    with pytest.raises(TableExistsError):
        save_table(spark.createDataFrame([(9,)], "x int"), f"{db}.{name}")
    assert sorted(r[0] for r in spark.table(f"{db}.{name}").collect()) == [1, 1, 2]
    again = save_table(spark.createDataFrame([(9,)], "x int"), f"{db}.{name}", overwrite=True)
    assert [r[0] for r in again.collect()] == [9]


def test_bare_name_goes_to_current_database(spark):
    name = f"bare_{uuid.uuid4().hex[:8]}"
    save_table(spark.createDataFrame([(1,)], "x int"), name)
    assert table_exists(spark, None, name)


def test_failed_write_keeps_previous_table(spark):
    db = ST.store_database(spark)
    name = f"keep_{uuid.uuid4().hex[:8]}"
    save_table(spark.createDataFrame([(1,)], "x int"), db, name)
    broken = spark.createDataFrame([("x",)], "s string").selectExpr("CAST(s AS INT) AS x")
    with pytest.raises(Exception):
        save_table(broken, db, name, overwrite=True)
    assert [r[0] for r in spark.table(f"{db}.{name}").collect()] == [1]


def test_stored_sample_is_reused_and_refreshed(spark, sf0001):
    seg = Segment(symptom="Depression")
    first = ST.load_or_create_sample(spark, sf0001, seg)
    rows = sorted(tuple(r) for r in first.collect())
    name = seg.table_name(ST.DEFAULT.digest(sf0001))
    assert table_exists(spark, ST.STORE_DATABASE, name)
    again = sorted(tuple(r) for r in ST.load_or_create_sample(spark, sf0001, seg).collect())
    assert again == rows
    refreshed = sorted(tuple(r) for r in
                       ST.load_or_create_sample(spark, sf0001, seg, refresh=True).collect())
    assert refreshed == rows


def test_table_name_encodes_segment_and_settings():
    seg = Segment("Anxiety and stress disorders", "Male", "<18", "Not_known")
    name = seg.table_name("abc")
    assert name == ("random_sample_symptom_Anxiety_and_stress_disorders_gender_Male"
                    "_ethnicity_Not_known_age_lt18_abc")
    assert ST.DEFAULT.digest() != ST.DEFAULT.with_(seed=7).digest()
    assert ST.DEFAULT.digest("/data/a") != ST.DEFAULT.digest("/data/b")


def test_overwrite_stopped_between_renames_keeps_the_previous_rows(spark):
    db = ST.store_database(spark)
    name = f"stop_{uuid.uuid4().hex[:8]}"
    save_table(spark.createDataFrame([(1,)], "x int"), db, name)
    spark.sql(f"ALTER TABLE {db}.{name} RENAME TO {db}.{name}__backup")
    assert recover_table(spark, db, name)
    assert [r[0] for r in spark.table(f"{db}.{name}").collect()] == [1]


def as_another_application(spark, monkeypatch, db, *names):
    """Forget the tables, as a catalog does that ends with its application."""
    again = uuid.uuid4().hex
    monkeypatch.setattr(tables, "_application", lambda _: again)
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {db}.{name}")


def one(x):
    return f"SELECT {x} AS x"


def test_a_dropped_name_is_free_again(spark):
    db, name = ST.store_database(spark), f"free_{uuid.uuid4().hex[:8]}"
    for x in (1, 2):
        save_table(spark.sql(one(x)), db, name)
        spark.sql(f"DROP TABLE {db}.{name}")
        assert not recover_table(spark, db, name)
    assert [r[0] for r in save_table(spark.sql(one(3)), db, name).collect()] == [3]


def test_a_later_application_finds_the_rows_published_last(spark, monkeypatch):
    db, name = ST.store_database(spark), f"again_{uuid.uuid4().hex[:8]}"
    save_table(spark.sql(one(1)), db, name)
    time.sleep(0.01)
    save_table(spark.sql(one(2)), db, name, overwrite=True)
    as_another_application(spark, monkeypatch, db, name)
    assert recover_table(spark, db, name)
    assert [r[0] for r in spark.table(f"{db}.{name}").collect()] == [2]
    spark.sql(f"DROP TABLE {db}.{name}")
    assert not recover_table(spark, db, name)


def test_an_unpublished_folder_is_never_used(spark, monkeypatch):
    db, name = ST.store_database(spark), f"half_{uuid.uuid4().hex[:8]}"
    save_table(spark.sql(one(1)), db, name)
    with monkeypatch.context() as patch:
        mark = tables._mark

        def stop(spark, folder, which):
            if which == tables.PUBLISHED:
                raise RuntimeError("stopped")
            mark(spark, folder, which)
        patch.setattr(tables, "_mark", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            save_table(spark.sql(one(2)), db, name, overwrite=True)
    as_another_application(spark, monkeypatch, db, name, f"{name}__backup")
    assert recover_table(spark, db, name)
    assert [r[0] for r in spark.table(f"{db}.{name}").collect()] == [1]


def test_dropped_for_good(spark, monkeypatch):
    db, name = ST.store_database(spark), f"gone_{uuid.uuid4().hex[:8]}"
    save_table(spark.sql(one(1)), db, name)
    tables.drop_table(spark, db, name)
    assert not table_exists(spark, db, name)
    assert tables._written_folders(spark, db, name) == {}
    save_table(spark.sql(one(2)), db, name)
    monkeypatch.setattr(tables, "_made", set())  # written by another process
    tables.drop_table(spark, f"{db}.{name}")
    as_another_application(spark, monkeypatch, db)
    assert not recover_table(spark, db, name)
