"""Physical plans: filters and column selections reach the Parquet scan, and
Python runs only where an ordered replay needs it."""

import contextlib
import io
import os

from recordyard.plans import catalogue, chat


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_active_users_push_the_filter_and_skip_passwords(spark):
    plan = _plan(chat.users_active(spark, _folder()))
    assert "PushedFilters: [IsNotNull(active), EqualTo(active,true)]" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("password" not in line for line in read)


def test_price_range_is_pushed_to_the_scan(spark):
    plan = _plan(catalogue.products_by_price(spark, _folder()))
    assert "GreaterThanOrEqual(price,3000.00)" in plan and "LessThanOrEqual(price,6000.00)" in plan


def test_message_counts_read_two_columns(spark):
    plan = _plan(chat.message_counts_by_channel(spark, _folder()))
    assert "ReadSchema: struct<_id:string,chanel_id:string>" in plan


def test_links_stay_in_the_jvm(spark):
    plan = _plan(chat.messages_resolved(spark, _folder()))
    assert "Python" not in plan and "ArrowEval" not in plan
