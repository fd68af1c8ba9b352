"""Streaming jobs resume from their checkpoints, and drop ingestion is exactly-once."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from offerlens.operators import ingest, lifecycle
from offerlens.plans import core
from offerlens.sources import schemas, tables
from offerlens.streaming import streams


def split_table(source_dir, table, folder, parts):
    """Copy a table into ``parts`` files, in file order, to stream them one after another."""
    data = pq.read_table(f"{source_dir}/{table}.parquet")
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/{table}-{i:03d}.parquet"
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_dedup_resumes_without_loss_or_repeats(spark, sf001, scratch):
    import os
    import shutil

    staged = f"{scratch}/staged"
    live = f"{scratch}/live"
    os.makedirs(staged)
    os.makedirs(live)
    files = split_table(sf001, "offer_events", staged, 3)
    for f in files[:2]:
        shutil.copy(f, live)
    streams.run_event_dedup(spark, live, f"{scratch}/clean", f"{scratch}/ck", max_files=1)
    first = streams.clean_events(spark, f"{scratch}/clean").count()
    shutil.copy(files[2], live)
    streams.run_event_dedup(spark, live, f"{scratch}/clean", f"{scratch}/ck", max_files=1)
    streams.run_event_dedup(spark, live, f"{scratch}/clean", f"{scratch}/ck", max_files=1)
    clean = streams.clean_events(spark, f"{scratch}/clean")
    expected = core.prepare_events(spark, sf001)
    assert 0 < first < clean.count()
    assert clean.count() == clean.select("transaction_id").distinct().count() == expected.count()
    cols = [f.name for f in schemas.PREPARED_EVENTS.fields]
    assert sorted(clean.select(*cols).collect()) == sorted(expected.collect())


def test_running_counts_equal_the_batch_result(spark, sf001, scratch):
    import os

    live = f"{scratch}/live"
    os.makedirs(live)
    split_table(sf001, "offer_events", live, 3)
    streams.run_offer_counts(spark, live, f"{scratch}/counts", f"{scratch}/ck1", max_files=1)
    got = {(r.offer_id, r.event): r.events for r in streams.offer_counts(spark, f"{scratch}/counts").collect()}
    events = core.prepare_events(spark, sf001)
    expected = {
        (r.offer_id, r.event): r["count"]
        for r in events.where("event in ('offer received','offer viewed','offer completed') and offer_id is not null")
        .groupBy("offer_id", "event").count().collect()
    }
    assert got == expected
    streams.run_daily_spend(spark, live, f"{scratch}/daily", f"{scratch}/ck2", max_files=1)
    daily = {r.day: r for r in streams.daily_spend(spark, f"{scratch}/daily").collect()}
    purchases = events.where("event = 'transaction'")
    assert sum(r.purchases for r in daily.values()) == purchases.count()
    accounts = purchases.where("account_id is not null").groupBy(F.floor("time_since_test_start").alias("day")).agg(
        F.countDistinct("account_id").alias("n")
    )
    assert {r.day: r.n for r in accounts.collect()} == {d: r.accounts for d, r in daily.items()}


def test_streamed_lifecycle_equals_the_batch_lifecycle(spark, sf001, scratch):
    import os

    live = f"{scratch}/live"
    os.makedirs(live)
    split_table(sf001, "offer_events", live, 3)
    catalog = tables.read_offer_catalog(spark, sf001)
    streams.run_offer_lifecycle(spark, live, catalog, f"{scratch}/state", f"{scratch}/ck", max_files=1)
    got = streams.current_lifecycle(spark, f"{scratch}/state")
    expected = core.build_lifecycle(spark, sf001)
    assert sorted(got.select(*expected.columns).collect()) == sorted(expected.collect())


def test_a_small_batch_rebuilds_only_its_accounts(spark, tiny, scratch):
    import os

    live, state = f"{scratch}/live", (f"{scratch}/state", f"{scratch}/checkpoint")
    os.makedirs(live)
    catalog, expected = tables.read_offer_catalog(spark, tiny), core.build_lifecycle(spark, tiny)
    account = expected.where("viewed_at is not null").agg(F.max("account_id")).first()[0]
    log = pq.read_table(f"{tiny}/offer_events.parquet")
    late = pc.fill_null(pc.and_(pc.equal(log["account_id"], account), pc.equal(log["event"], "offer viewed")), False)
    for name, rows in (("first", log.filter(pc.invert(late))), ("late", log.filter(late))):
        pq.write_table(rows, f"{live}/offer_events-{name}.parquet")
        streams.run_offer_lifecycle(spark, live, catalog, *state, account_buckets=4)
    assert sorted(streams.current_lifecycle(spark, state[0]).collect(), key=repr) == sorted(expected.select(*lifecycle.LIFECYCLE_COLUMNS).collect(), key=repr)
    rebuilt = spark.read.parquet(f"{state[0]}/lifecycle/version=1")
    assert {row[0] for row in rebuilt.select("account_id").collect()} == {account}


# Made-up drop lines: valid, cut short, blank, not an object, a quoted time, and an extra field.
LINES = [
    '{"event_id": 900000000001, "account_id": "acct-x", "event": "transaction", "time_since_test_start": 2.5, '
    '"value": {"amount": 12.5}, "logged_at": "2019-01-03T12:00:00.123456Z"}',
    '{"event_id": 900000000002, "account_id": "acct-x", "event": "transaction", "time_since_test_start": 3.0, "val',
    "",
    "[1, 2, 3]",
    '{"event_id": 900000000003, "account_id": "acct-y", "event": "transaction", "time_since_test_start": "3.5", '
    '"value": {"amount": 1.0}, "logged_at": "2019-01-04T12:00:00Z"}',
    '{"event_id": 900000000004, "account_id": null, "event": "offer received", "time_since_test_start": 4, '
    '"value": {"offer id": "o1"}, "logged_at": "2019-01-05T00:00:00Z", "client_info": "made-up device text"}',
    '{"event_id": 900000000001, "account_id": "acct-x", "event": "transaction", "time_since_test_start": 2.5, '
    '"value": {"amount": 12.5}, "logged_at": "2019-01-03T12:00:00.123456Z"}',
]


VALID = LINES[0]
# Made-up faults: text after the object, two objects, an array element more, a time without a date, a date without a time.
BAD_LINES = [VALID + " x", VALID + VALID, VALID + ", 1", VALID.replace("2019-01-03T12:00:00.123456Z", "12:00:00"), VALID.replace("T12:00:00.123456Z", "")]


def test_lines_must_be_one_object_with_a_full_time(spark):
    lines = [VALID, *BAD_LINES]
    frame = spark.createDataFrame([("drop-c.json", i, line) for i, line in enumerate(lines)], schemas.EVENT_DROPS)
    assert [r.line_no for r in ingest.validate_lines(frame).where("valid").collect()] == [0]


def drops_frame(spark, name="drop-a.json"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(LINES)], schemas.EVENT_DROPS)


def test_drop_lines_are_validated_and_merged_once(spark, sf001):
    log = core.prepare_events(spark, sf001)
    merged, bad = ingest.merge_drops(log, drops_frame(spark))
    added = {r.transaction_id: r for r in merged.where("source = 'drop'").collect()}
    assert set(added) == {900000000001, 900000000004}
    assert added[900000000001].transaction_amount == 12.5
    assert added[900000000001].logged_at.microsecond == 123456
    assert added[900000000004].account_id is None and added[900000000004].offer_id == "o1"
    assert sorted(r.line_no for r in bad.collect()) == [2, 3, 4, 5]
    assert merged.count() == log.count() + 2
    again, _ = ingest.merge_drops(merged.drop("source"), drops_frame(spark))
    assert again.count() == merged.count()


def test_existing_log_rows_win(spark, sf001):
    log = core.prepare_events(spark, sf001)
    known = log.first()
    line = (
        f'{{"event_id": {known.transaction_id}, "account_id": "someone-else", "event": "transaction", '
        '"time_since_test_start": 1.0, "value": {}, "logged_at": "2019-01-02T00:00:00Z"}'
    )
    drops = spark.createDataFrame([("drop-b.json", 1, line)], schemas.EVENT_DROPS)
    merged, _ = ingest.merge_drops(log, drops)
    row = merged.where(F.col("transaction_id") == known.transaction_id).collect()
    assert len(row) == 1 and row[0].source == "log" and row[0].account_id == known.account_id


def test_streamed_drop_ingest_equals_batch_and_ignores_replays(spark, sf001, scratch):
    import os
    import shutil

    live = f"{scratch}/live"
    os.makedirs(live)
    files = split_table(sf001, "event_drops", live, 2)
    shutil.copy(files[0], f"{live}/event_drops-replay.parquet")
    log = core.prepare_events(spark, sf001)
    streams.run_drop_ingest(spark, live, log, f"{scratch}/state", f"{scratch}/ck", max_files=1)
    got = streams.merged_log(spark, log, f"{scratch}/state")
    expected, bad = ingest.merge_drops(log, tables.read_event_drops(spark, sf001))
    assert got.count() == got.select("transaction_id").distinct().count() == expected.count()
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    quarantined = spark.read.parquet(f"{scratch}/state/quarantine")
    assert quarantined.count() == bad.count()


def test_streamed_account_activity_survives_a_restart(spark, sf001, scratch):
    import os
    import shutil

    from offerlens.operators import audit

    staged = f"{scratch}/staged"
    live = f"{scratch}/live"
    os.makedirs(staged)
    os.makedirs(live)
    files = split_table(sf001, "offer_events", staged, 2)
    shutil.copy(files[0], live)
    streams.run_account_activity(spark, live, f"{scratch}/activity", f"{scratch}/ck")
    shutil.copy(files[1], live)
    streams.run_account_activity(spark, live, f"{scratch}/activity", f"{scratch}/ck")
    got = sorted(streams.account_activity(spark, f"{scratch}/activity").collect(), key=repr)
    expected = sorted(audit.account_activity(core.prepare_events(spark, sf001)).collect(), key=repr)
    assert got == expected


def test_newest_file_first_loses_nothing(spark, sf001, scratch):
    import os
    import time

    from offerlens.operators import audit

    live = f"{scratch}/live"
    os.makedirs(live)
    now = time.time()
    for age, path in enumerate(split_table(sf001, "offer_events", live, 3)):
        os.utime(path, (now - 1000 * age, now - 1000 * age))  # the stream takes the oldest file first
    state = lambda name: (f"{scratch}/{name}", f"{scratch}/{name}-checkpoint")
    ordered = lambda df, columns: sorted(df.select(*columns).collect(), key=repr)

    streams.run_event_dedup(spark, live, *state("clean"), max_files=1)
    events = core.prepare_events(spark, sf001)
    assert ordered(streams.clean_events(spark, f"{scratch}/clean"), events.columns) == ordered(events, events.columns)

    streams.run_account_activity(spark, live, *state("activity"), max_files=1)
    activity = audit.account_activity(events)
    assert ordered(streams.account_activity(spark, f"{scratch}/activity"), activity.columns) == ordered(activity, activity.columns)

    streams.run_offer_lifecycle(spark, live, tables.read_offer_catalog(spark, sf001), *state("cycle"), max_files=1)
    lifecycle = core.build_lifecycle(spark, sf001)
    assert ordered(streams.current_lifecycle(spark, f"{scratch}/cycle"), lifecycle.columns) == ordered(lifecycle, lifecycle.columns)


def test_streams_read_tables_stored_as_folders(spark, tiny, scratch):
    folder = f"{scratch}/tables"
    tables.read_offer_events(spark, tiny).repartition(3).write.parquet(f"{folder}/offer_events.parquet")
    assert streams.stream_event_dedup(spark, folder).count() == core.prepare_events(spark, tiny).count()
