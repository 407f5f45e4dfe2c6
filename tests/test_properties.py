"""Properties of the scans and folds on generated logs: they match a plain
loop, and cutting or reshuffling the input changes nothing."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordyard.functions.ids import consecutive_ids
from recordyard.operators import folds

logs = st.lists(st.tuples(st.integers(0, 2), st.integers(-50, 120)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, log, parts):
    rows = [(i * 3 + 1, k, a) for i, (k, a) in enumerate(log)]
    return rows, spark.createDataFrame(rows, "seq bigint, k bigint, a bigint").repartition(parts)


@SETTINGS
@given(log=logs, parts=st.integers(1, 5), width=st.sampled_from([4, 16, 1 << 20]))
def test_floored_balance_is_a_loop(spark, log, parts, width):
    rows, df = _frame(spark, log, parts)
    got = {r["seq"]: r["balance"] for r in folds.floored_balance(df, ["k"], "seq", "a", 100, width=width).collect()}
    want, bal = {}, {}
    for seq, k, a in rows:
        bal[k] = max(0, bal.get(k, 100) - a)
        want[seq] = bal[k]
    assert got == want


@SETTINGS
@given(log=logs, parts=st.integers(1, 5), width=st.sampled_from([4, 16, 1 << 20]))
def test_running_sum_and_last_are_loops(spark, log, parts, width):
    rows, df = _frame(spark, log, parts)
    value = F.when(F.col("a") % 3 == 0, F.col("a"))
    out = folds.running_sum(df, ["k"], "seq", F.col("a"), "total", width=width)
    out = folds.running_last(out, ["k"], "seq", {"last": (value, True), "prior": (value, False)}, width=width)
    got = {r["seq"]: (r["total"], r["last"], r["prior"]) for r in out.collect()}
    want, total, last = {}, {}, {}
    for seq, k, a in rows:
        prior = last.get(k)
        total[k] = total.get(k, 0) + a
        if a % 3 == 0:
            last[k] = a
        want[seq] = (total[k], last.get(k), prior)
    assert got == want


@SETTINGS
@given(seqs=st.sets(st.integers(-10**12, 10**12), min_size=1, max_size=80), parts=st.integers(1, 6))
def test_consecutive_ids_ignore_partitioning(spark, seqs, parts):
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint").repartition(parts)
    got = {r["seq"]: r["n"] for r in consecutive_ids(df, "seq", "n", partitions=parts).collect()}
    assert got == {s: i + 1 for i, s in enumerate(sorted(seqs))}
