"""Meter readings and message tracing against plain Python."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from streamrelay.operators import readings, tracing
from streamrelay.plans import delivery
from streamrelay.plans import readings as jobs
from streamrelay.sources.tables import ENVELOPE, SCHEMAS, read_table
from tests import brute

DAY = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)


def member_text(value):
    """The text a sink value holds, in a list; an empty list if it is no one-member object."""
    try:
        members = json.loads(brute.decode(value) or "", object_pairs_hook=list)
    except ValueError:
        return []
    fits = isinstance(members, list) and len(members) == 1 and isinstance(members[0], tuple) and members[0][0] == "value_string"
    return [members[0][1]] if fits and isinstance(members[0][1], str | None) else []


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_load_test_audit(spark, data_root, name):
    folder = f"{data_root}/{name}"
    texts = {t for r in read_table(spark, folder, "sink_records").collect() for t in member_text(r.value)}
    stored = {(r.topic, r.partition, r.offset): brute.decode(r.value) for r in read_table(spark, folder, "topic_records").collect()}
    messages = defaultdict(list)
    for r in read_table(spark, folder, "delivery_receipts").collect():
        messages[r.client_id, r.msg_seq].append(r)
    want = defaultdict(Counter)
    for (client, _), receipts in messages.items():
        places = [(r.topic, r.partition, r.offset) for r in receipts if r.error is None]
        logged = [stored[p] for p in places if p in stored]
        reached = any((t if t is None else t[6:]) in texts or (t if t is None else t[6:106]) in texts for t in logged)
        day = min(r.sent_at for r in receipts).date()
        want[client, day].update({"messages": 1, "acknowledged": bool(places), "logged": bool(logged), "relayed": reached})
    got = {(r.client_id, r.day): tuple(r)[2:] for r in delivery.load_test_audit(spark, folder).collect()}
    assert got == {k: tuple(v[c] for c in ("messages", "acknowledged", "logged", "relayed")) for k, v in want.items()}
    assert len(got) > 1 or name != "sf0.01"


def test_either_projection_counts_as_relayed(spark):
    long = "event-" + "ä" * 130
    values = {0: long.encode(), 1: long.encode() + b"x", 2: None, 3: b"event-\xff", 4: b"tiny", 5: b"event-lost"}
    records = spark.createDataFrame([(None, v, "t", 0, i, DAY, 0) for i, v in values.items()] * 2, ENVELOPE)
    sink = [json.dumps({"value_string": "ä" * 100}), '{"value_string": null}', '{"value_string":"\\ufffd"}', '{"value_string":""}', '{"value_string":"lost","more":1}']
    sink = spark.createDataFrame([(None, v.encode(), "s", 0, i, DAY, 0) for i, v in enumerate(sink)], ENVELOPE)
    rows = [(i, "c", i, "t", 0, i, None, DAY, DAY, 1) for i in range(7)] + [(9, "c", 9, None, None, None, "", DAY, DAY, 1)]
    rows.append((10, "c", 0, "t", 0, 5, None, DAY - dt.timedelta(days=1), DAY, 1))  # message 0 was first sent a day earlier
    receipts = spark.createDataFrame(rows, SCHEMAS["delivery_receipts"])
    got = {tuple(r) for r in tracing.load_test_audit(receipts, records, sink).collect()}
    assert got == {("c", dt.date(2026, 3, 3), 1, 1, 1, 1), ("c", dt.date(2026, 3, 4), 7, 6, 5, 4)}


READING = '{"meter":"m","kwh":1.5,"volt":230,"status":"fault","note":null}'
OTHERS = {
    "not an object": "[1]",
    "text after it": READING + " x",
    "two objects": READING + READING,
    "an element after it": READING + ',"x"',
    "closed early": READING + "] x",
    "another white space": READING + "\u00a0",
    "meter as a number": READING.replace('"m"', "5"),
    "energy as a string": READING.replace("1.5", '"1.5"'),
    "voltage null": READING.replace("230", "null"),
    "status true": READING.replace('"fault"', "true"),
    "names in capitals": READING.replace("kwh", "KWH"),
    "a member missing": '{"meter":"m","kwh":1,"volt":1}',
    "not a number": READING.replace("1.5", "NaN"),
    "empty": "",
}


def test_readings_and_quarantine(spark, scratch):
    good = [READING, f" \n{READING}\t", READING.replace("1.5", "-2e1").replace("fault", "Fault"), READING.replace('"m"', '"M"')]
    texts = [*good, *OTHERS.values()]
    rows = [(b"k", f"EVENT-{t}".encode(), "t", 0, i, DAY + dt.timedelta(hours=20 * (i == 1), days=-30000 * (i == 3)), 0) for i, t in enumerate(texts)]
    rows += [(b"", None, "t", 0, 90, DAY, 0), (None, f"event-{READING}".encode(), "t", 0, 91, DAY, 0), (b"k", b"event-\xff", "t", 0, 92, DAY, 0)]
    parsed = readings.parse_readings(spark.createDataFrame(rows * 2, ENVELOPE))
    typed, quarantined = readings.write_readings(parsed, f"{scratch}/out")
    left = {r.offset: r.raw_value for r in spark.read.parquet(quarantined).collect()}
    assert left == {r[4]: r[1] for r in rows if r[4] >= len(good) and r[4] != 91}
    usage = {tuple(r) for r in readings.daily_usage(spark.read.schema(readings.READINGS).parquet(typed)).collect()}
    past = (DAY - dt.timedelta(days=30000)).date()
    assert usage == {("m", DAY.date(), 3, -17.0, 230.0, 230.0, 2), ("M", past, 1, 1.5, 230.0, 230.0, 1)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_meter_daily_usage(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows = read_table(spark, folder, "topic_records").where("topic = 'ingest.readings' and key is not null").collect()
    want = defaultdict(list)
    for r in {(r.partition, r.offset): r for r in rows}.values():
        try:
            reading = json.loads((brute.decode(r.value) or "")[6:])
        except ValueError:
            continue
        if isinstance(reading, dict) and isinstance(reading.get("meter"), str) and isinstance(reading.get("kwh"), int | float):
            want[reading["meter"], r.timestamp.date()].append(reading)
    got = {(r.meter, r.day): tuple(r)[2:] for r in jobs.meter_daily_usage(spark, folder).collect()}
    assert set(got) == set(want) and len(got) > 5
    for k, own in want.items():
        volts = [r["volt"] for r in own]
        assert got[k] == (len(own), pytest.approx(sum(r["kwh"] for r in own)), min(volts), max(volts), sum(r["status"] == "fault" for r in own))
