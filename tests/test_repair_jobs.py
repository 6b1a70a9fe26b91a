"""Jobs that catch up, restate, repair and index, and what a repeated or later run leaves."""

import datetime as dt

from logsluice.config import new_run_dir
from logsluice.plans import file_load_jobs, offset_reports, order_repair_jobs, restart_jobs, restatement_jobs, term_index_jobs
from logsluice.schemas import DOC_REQUESTS, ENVELOPE, OFFSETS
from logsluice.streaming.positions import GroupPositions

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
LINE = "0,H1,now,10.0.0.1,10.0.0.2,1,2,a,b,c,d,e,f,http://x/"


def message(offset, value, minute=0, topic="weblog"):
    return (topic, 0, offset, None, value, T0 + dt.timedelta(minutes=minute))


def test_a_catch_up_holds_its_limit_and_ends_where_the_bounds_do(spark, odd):
    target = new_run_dir(spark, "test")
    rows = restart_jobs.outage_catch_up(spark, odd, target=target, limit=150, stop_after_batches=2).collect()
    assert max(r["until_offset"] - r["from_offset"] for r in rows) <= 150
    assert {r["batch_id"] for r in rows} == set(range(max(r["batch_id"] for r in rows) + 1))
    ends = {}
    for r in sorted(rows, key=lambda r: (r["partition"], r["batch_id"])):
        assert ends.get(r["partition"], r["from_offset"]) == r["from_offset"]
        ends[r["partition"]] = r["until_offset"]
    stored = GroupPositions(spark, f"{target}/positions").before(restart_jobs.CATCH_UP_GROUP).collect()
    assert {r["partition"]: r["stored"] for r in stored} == ends
    assert sorted(restart_jobs.outage_catch_up(spark, odd, target=target).collect()) == sorted(rows)


def test_a_catch_up_reads_the_topic_once_however_many_batches_it_takes(spark, monkeypatch):
    root = new_run_dir(spark, "test")
    lot = [message(offset, LINE) for offset in (9, 1, 7, 0, 1)]
    spark.createDataFrame(lot, ENVELOPE).write.parquet(f"{root}/access_messages.parquet")
    bounds = spark.createDataFrame([("weblog", 0, 0, 10, T0)], "topic string, partition int, earliest long, latest long, captured_at timestamp")
    bounds.write.parquet(f"{root}/topic_bounds.parquet")
    spark.createDataFrame([], OFFSETS).write.parquet(f"{root}/consumer_offsets.parquet")
    seen = spark.sparkContext.accumulator(0)
    read = restart_jobs.read_messages

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    def counted(*args, **options):
        messages = read(*args, **options)
        return messages.mapInArrow(count, messages.schema)

    monkeypatch.setattr(restart_jobs, "read_messages", counted)
    rows = restart_jobs.outage_catch_up(spark, root, limit=3).collect()
    assert sorted(map(tuple, rows)) == [(0, 0, 0, 3, 2), (1, 0, 3, 6, 0), (2, 0, 6, 9, 1), (3, 0, 9, 10, 1)]
    assert seen.value == len(lot)


def test_a_repeated_day_restates_nothing(spark, odd):
    target = new_run_dir(spark, "test")
    first = sorted(restatement_jobs.house_traffic_restatement(spark, odd, target=target).collect(), key=str)
    restatement_jobs.restate_day(spark, odd, first[len(first) // 2]["day"], target)
    published = restatement_jobs.published_traffic(spark, target).collect()
    last = {(r["houseid"], r["hour"]): (r["lines_after"], r["sources"]) for r in sorted(first, key=lambda r: r["day"])}
    assert {(r["houseid"], r["hour"]): (r["lines"], r["sources"]) for r in published} == last


def test_a_repaired_order_never_replaces_a_newer_one(spark):
    target = new_run_dir(spark, "test")
    values = ["early,7", "late, 7 ", "spaced, 8", "newer,8", "big,3000000000", "bad,x", None, "+3 again,+3", "zero,03"]
    rows = [message(i, value, i, "orders") for i, value in enumerate(values)]
    order_repair_jobs.load_orders(spark, spark.createDataFrame(rows, ENVELOPE), target, 0)
    assert order_repair_jobs.quarantined(spark, target).count() == 5
    for load in (1, 1, 2):
        order_repair_jobs.replay_quarantine(spark, target, load)
        orders = order_repair_jobs.orders_table(spark, target).rows()
        assert {r["id"]: (r["name"], r["replayed"]) for r in orders.collect()} == {
            7: ("late", True), 8: ("newer", False), 3_000_000_000: ("big", True), 3: ("zero", False)
        }
        assert {r["value"] for r in order_repair_jobs.quarantined(spark, target).collect()} == {"bad,x", None}


def test_the_index_forgets_tokens_of_replaced_documents(spark):
    target = new_run_dir(spark, "test")

    def write(load, *documents):
        rows = [
            {"request_id": 10 * load + i, "collection": "c", "doc_id": name, "written_at": T0 + dt.timedelta(days=load), "body": body}
            for i, (name, body) in enumerate(documents)
        ]
        empty = dict.fromkeys(DOC_REQUESTS.fieldNames())
        requests = spark.createDataFrame([tuple((empty | row).values()) for row in rows], DOC_REQUESTS)
        term_index_jobs.index_requests(spark, requests, target, load)

    def found(term, prefix=False):
        return sorted(r["id"] for r in term_index_jobs.search_index(spark, target, "c", term, prefix).collect())

    write(0, ("a", '{"t": "Red-apple", "n": 12}'), ("b", '{"t": "red red"}'), ("x", "not json"))
    assert found("RED") == ["a", "b"] and found("12") == ["a"] and found("app", prefix=True) == ["a"]
    for _ in range(2):
        write(1, ("a", '{"t": "green apple"}'), ("b", '{"t": null}'))
        assert found("red") == [] and found("apple") == ["a"] and found("gr", prefix=True) == ["a"] and found("12") == []
    write(2, ("b", '{"t": "red"}'))
    assert found("red") == ["b"]
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = term_index_jobs.search_index(spark, target, "c", "red")._jdf.queryExecution().toString()
    assert "EqualTo(token,red)" in plan


def test_each_call_loads_only_new_files(spark):
    run = new_run_dir(spark, "test")
    lots = [[message(5, LINE), message(6, "short")], [message(2, LINE), message(5, LINE), message(9, LINE)]]
    for number, lot in enumerate(lots, 1):
        spark.createDataFrame(lot, ENVELOPE).write.parquet(f"{run}/landing/access_messages-{number}.parquet")
        assert file_load_jobs.load_new_files(spark, f"{run}/landing", f"{run}/out") == number
    assert file_load_jobs.load_new_files(spark, f"{run}/landing", f"{run}/out") == 3
    stored = file_load_jobs.stored_lines(spark, f"{run}/out").collect()
    assert sorted((r["offset"], r["run"]) for r in stored) == [(2, 2), (5, 1), (9, 2)]


def test_a_resumed_group_starts_at_its_last_commit(spark, odd):
    target = new_run_dir(spark, "test")
    first = offset_reports.stored_offset_resume_counts(spark, odd, target=target).collect()
    again = offset_reports.stored_offset_resume_counts(spark, odd, target=target).collect()
    assert {(r["topic"], r["partition"], r["next_offset"], 0) for r in first} == {
        (r["topic"], r["partition"], r["start"], r["messages"]) for r in again
    }
    unknown = offset_reports.stored_offset_resume_counts(spark, odd, group="never seen").collect()
    assert unknown and all(r["start"] == 0 and r["messages"] > 0 for r in unknown)
