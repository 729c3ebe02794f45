"""Set-based drop loading against a row-by-row dictionary model, on generated drops."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitlane.feeds import feed
from pitlane.operators.drops import processed_from_raw
from pitlane.plans import ingest
from pitlane.sinks.writers import MergeRejected, merge_into, read_table

SPEC = feed("constructors")
DATES = ["2021-03-21", "2021-03-28", "2021-04-04", "2021-04-11"]

row = st.tuples(
    st.sampled_from(DATES),
    st.one_of(st.none(), st.integers(1, 4)),
    st.sampled_from(["red", "blue", None]),
    st.sampled_from(["Red", "Rouge", " Red", None]),
)


def model(rows):
    """Apply drops one at a time: NULL keys aside, repeats once, conflicting drops rejected."""
    table = {}
    for d in sorted({r[0] for r in rows}):
        drop = {r for r in rows if r[0] == d and r[1] is not None}
        keys = [r[1] for r in drop]
        if len(keys) != len(set(keys)):
            continue
        for r in drop:
            table[r[1]] = (r[2], r[3], d)
    return table


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, max_size=14))
def test_processed_matches_sequential_model(spark, rows):
    raw = spark.createDataFrame(
        [(k, ref, name, None, None, d) for d, k, ref, name in rows],
        SPEC.ddl + ", file_date STRING",
    )
    got = {r["constructor_id"]: (r["constructor_ref"], r["name"], r["file_date"])
           for r in processed_from_raw(raw, SPEC, "t").collect()}
    assert got == model(rows)


def test_merge_replaces_inserts_and_keeps(spark, scratch):
    path = f"{scratch}/t"
    schema = "k BIGINT, v STRING, b BIGINT"
    first = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (1500, "c", 1)], schema)
    merge_into(spark, first, path, ["k"], partition_by="b")
    second = spark.createDataFrame([(2, "B", 0), (3, "C", 0)], schema)
    report = merge_into(spark, second, path, ["k"], partition_by="b")
    assert report.partitions_rewritten == 1
    got = {r["k"]: r["v"] for r in read_table(spark, path).collect()}
    assert got == {1: "a", 2: "B", 3: "C", 1500: "c"}


def test_untouched_partitions_keep_their_files(spark, scratch):
    path = f"{scratch}/t"
    schema = "k BIGINT, v STRING, b BIGINT"
    merge_into(spark, spark.createDataFrame([(1, "a", 0), (1500, "c", 1)], schema), path, ["k"],
               partition_by="b")
    import os

    part = os.path.join(path, "b=1")
    before = sorted(os.listdir(part))
    merge_into(spark, spark.createDataFrame([(2, "x", 0)], schema), path, ["k"], partition_by="b")
    assert sorted(os.listdir(part)) == before


def test_rejected_batch_leaves_table_unchanged(spark, scratch):
    path = f"{scratch}/t"
    schema = "k BIGINT, v STRING"
    merge_into(spark, spark.createDataFrame([(1, "a"), (2, "b")], schema), path, ["k"])
    before = sorted(tuple(r) for r in read_table(spark, path).collect())
    dup = spark.createDataFrame([(3, "x"), (3, "y")], schema)
    try:
        merge_into(spark, dup, path, ["k"])
        raise AssertionError("duplicate keys were accepted")
    except MergeRejected:
        pass
    nulls = spark.createDataFrame([(None, "x")], schema)
    try:
        merge_into(spark, nulls, path, ["k"])
        raise AssertionError("NULL keys were accepted")
    except MergeRejected:
        pass
    changed = spark.createDataFrame([(5, 1.0)], "k BIGINT, v DOUBLE")
    try:
        merge_into(spark, changed, path, ["k"])
        raise AssertionError("a changed schema was accepted")
    except MergeRejected:
        pass
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == before


def test_interrupted_merge_is_finished_by_the_next_one(spark, scratch):
    path = f"{scratch}/store/t"
    schema = "k BIGINT, v STRING"
    merge_into(spark, spark.createDataFrame([(1, "a")], schema), path, ["k"])
    # A merge whose staging was complete but which stopped before replacing the table.
    pending = f"{scratch}/store/_staging/t/0000/merged"
    spark.createDataFrame([(1, "a"), (2, "b")], schema).write.parquet(pending)
    merge_into(spark, spark.createDataFrame([(3, "c")], schema), path, ["k"])
    got = {r["k"]: r["v"] for r in read_table(spark, path).collect()}
    assert got == {1: "a", 2: "b", 3: "c"}
    # It is finished once: a later merge does not bring its rows back.
    merge_into(spark, spark.createDataFrame([(2, "B")], schema), path, ["k"])
    merge_into(spark, spark.createDataFrame([(4, "d")], schema), path, ["k"])
    got = {r["k"]: r["v"] for r in read_table(spark, path).collect()}
    assert got == {1: "a", 2: "B", 3: "c", 4: "d"}


def test_disjoint_drops_equal_one_full_load(spark, scratch):
    from feeds_fixture import write_golden_drops

    raw = f"{scratch}/raw"
    dates = write_golden_drops(raw)
    inc = ingest.Store(f"{scratch}/inc")
    for d in dates:
        ingest.ingest_drops(spark, "results", raw, inc, "t", [d])
    full = ingest.Store(f"{scratch}/full")
    ingest.full_load(spark, raw, full, "t")
    cols = [c for c in ingest.processed_table(spark, inc, "results").columns
            if c not in ("file_date", "ingestion_date")]
    a = {tuple(r) for r in ingest.processed_table(spark, inc, "results").select(cols).collect()}
    b = {tuple(r) for r in ingest.processed_table(spark, full, "results").select(cols).collect()}
    assert a == b
    assert ingest.processed_table(spark, full, "results").where(F.col("file_date").isNotNull()) \
        .count() == 0
