"""Edge-case datasets that exercise the limits of the table schemas.

All values are synthetic, including the corrupted text and injection payloads. Ties, nulls,
duplicates and extreme values are common, a third of the rows share one key and one timestamp,
and each table is a directory of several files.
"""

import json
import random
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from offermill.faults.profile import DEFAULT_WEIGHTS
from offermill.schemas import RECORD_FIELDS

STATIC_TABLES = ("product_catalog", "pick_lists", "fault_profiles")
ROW_COUNT = 3000
START_TIME = datetime(2025, 3, 8, 20, tzinfo=UTC)

EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        '"',
        '""',
        '"""',
        '"a"',
        'a""',
        '"a""',
        "a,b",
        "#a",
        "a\\",
        "it's",
        "\\'",
    ],
    *["a\nb", "a\r\nb", 'a"\n', "\t", "\x00", "a\x00b", "\x0b\x7f\x85", "\u2028"],
    *["Ёлка", "Ёлка\u200b", "café №5", "\ufffd", "😀", "\uff5e", "%s", "null"],
    *["x'; --", "x' OR 1", "<ScRiPt>", "<ſcript"],
]
INVALID_UTF8_BYTES = [
    b"\xed\xa0\x80",
    b"\xff",
    b"\xc0\xaf",
    b"\xe2\x82",
    b"\xf4\x90\x80\x80",
    b"\x80",
]
NON_RECORD_KINDS = ["text"] * 4 + ["bytes", "Record"]
EDGE_CASE_PRICES = [None, 0, -1, 1, -(2**31), 2**31 - 1]
EDGE_CASE_LABELS = [None, "", "Normal", "normal ", "normal\x00", *DEFAULT_WEIGHTS]
PAST_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(1901, 5, 5, 5, 5, 5, 5, tzinfo=UTC),
]
EXTREME_TIMESTAMPS = [
    *PAST_TIMESTAMPS,
    datetime(2106, 2, 7, 6, 28, 15, 999_999, tzinfo=UTC),
    datetime(2106, 2, 7, 6, 28, 16, tzinfo=UTC),
]
NON_OFFER_PAYLOADS = [
    *[
        None,
        b"",
        b" ",
        b"{}",
        b" {\n} ",
        b"null",
        b"7",
        b'"normal"',
        b"[]",
        b"\xff\xfe{}",
        b"{",
    ],
    b'[{"data_quality": "normal"}]',
    b'{"d\\u0061ta_quality": "escaped", "inner": {"data_quality": "normal"}}',
    b'{"inner": {"data_quality":"normal"}, "data_quality"\n:"spaced"}',
    b'{"data_quality": "normal",}',
    b'{data_quality: "normal"}',
    b'{"data_quality": "normal" "stock": 1}',
    b'{"data_quality": "normal", "stock": "x", "category": "open',
    b'{"data_quality": "normal", "category": "x\n, "stock": 2}',
    b'{"data_quality": "normal", "note": "raw\ttab"}',
    b'{"Data_Quality": "normal", "inner": {"data_quality": "normal"}, "": 1, " a\\" b": " "}',
]
MISTYPED_VALUES = {
    "price_rub": ["12", "", 1.5, 2.0, 2**31, -(2**63) - 1, True, [1], {"stock": 1}],
    "stock": ["7", 1e3, False],
    "seller_rating": ["4.5", "NaN", 4, [4.5]],
    "session_id": [12345, -1],
    "timestamp": [
        1741500000,
        "",
        "2025-02-30T10:00:00",
        "2025-03-09T10:00:00' --",
        None,
    ],
    "record_id": [
        "rec_",
        "rec_1\n",
        "rec_" + "9" * 18,
        "rec_" + "1" * 19,
        "rec_٣",
        "REC_5",
        5,
    ],
}


class _EdgeCaseGenerator:
    def __init__(self, products: list[dict]):
        self.random = random.Random(7)
        self.products = products

    def sometimes(self, default, edge_cases, probability=0.15):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def text(self, default):
        return self.sometimes(default, [None] * 8 + EDGE_CASE_TEXTS)

    def moment(self):
        """Return a random timestamp from clusters over three days that skip some 6-hour blocks."""
        hour = self.random.choice([0, 3, 4, 9, 10, 11, 30, 31, 55])
        seconds = self.random.randrange(0, 900) + self.random.choice(
            [0, 0, 0.5, 0.000001]
        )
        timestamp = START_TIME + timedelta(hours=hour, seconds=seconds)
        return self.sometimes(
            timestamp, [START_TIME + timedelta(hours=4, microseconds=123_456)], 0.33
        )

    def offer(self, counter, base_ts):
        product = self.sometimes(
            self.random.choice(self.products), self.products[:1], 0.33
        )
        low, high = product["price_range"]
        offset = self.random.choice(
            [0, 0, 60, -60, 120, 120.000001, -300, -7200, -30 * 3600]
        )
        record_number = self.sometimes(counter, [1], 0.1)
        return {
            "record_id": self.text(
                f"rec_{record_number:08d}" + self.sometimes("", ["_dup", "_dup_dup"])
            ),
            "product_id": self.text(product["product_id"]),
            "product_name": self.text(product["product_name"]),
            "category": self.text(product["category"]),
            "price_rub": self.sometimes(
                self.random.randint(low, high), [*EDGE_CASE_PRICES, high * 21 // 20]
            ),
            "stock": self.sometimes(self.random.randint(1, 9), EDGE_CASE_PRICES),
            "seller_rating": self.sometimes(4.5, [None, float("nan"), 0.0, 1e21, 1e-7]),
            "event_ts": self.sometimes(
                base_ts + timedelta(seconds=offset), [None], 0.05
            ),
            "marketplace": self.text(self.random.choice(["North", "Юг", "Nörth"])),
            "session_id": self.text(f"sess_{self.random.randrange(150)}"),
            "user_region": self.text("Восток"),
            "data_quality": self.sometimes("normal", EDGE_CASE_LABELS, 0.3),
        }

    def stored_offer(self, counter, base_ts):
        offer = self.offer(counter, base_ts)
        return {
            **offer,
            "event_ts": self.sometimes(offer["event_ts"], EXTREME_TIMESTAMPS, 0.05),
        }

    def wire_offer(self, counter, base_ts):
        offer = self.offer(counter, base_ts)
        event_ts = self.sometimes(offer.pop("event_ts"), PAST_TIMESTAMPS, 0.02)
        naive_iso = event_ts and event_ts.replace(tzinfo=None).isoformat()
        offer["timestamp"] = self.sometimes(
            naive_iso, [event_ts and event_ts.isoformat()]
        )
        return offer

    def repeated(self, rows):
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 2)
        )
        return self.random.sample(rows, len(rows))

    def counters(self):
        candidates = [*range(1, ROW_COUNT), *range(10**8 - 500, 10**8 + 500), 10**17]
        return self.random.sample(candidates, ROW_COUNT)

    def topic_messages(self):
        messages = []
        for counter in self.counters():
            base_ts = self.moment()
            offer = self.wire_offer(counter, base_ts)
            if offer["seller_rating"] != offer["seller_rating"]:
                del offer["seller_rating"]
            for name, values in MISTYPED_VALUES.items():
                if self.random.random() < 0.04:
                    offer[name] = self.random.choice(values)
            offer.pop(self.sometimes(None, list(offer)), None)
            payload = json.dumps(offer, ensure_ascii=self.random.random() < 0.3)
            messages.append(
                (self.sometimes(payload.encode(), NON_OFFER_PAYLOADS, 0.08), base_ts)
            )
            lag = timedelta(
                seconds=self.random.choice([0, 1, -300, 300, 300.000001, 7200])
            )
            if self.random.random() < 0.1:
                messages.append(
                    (json.dumps({"extra": [1, {}], **offer}).encode(), base_ts + lag)
                )
            if self.random.random() < 0.1:
                duplicate = {**offer, "record_id": f"{offer.get('record_id')}_dup"}
                payload = json.dumps({**duplicate, "data_quality": "duplicate"})
                escaped = payload.replace("duplicate", "\\u0064uplicate")
                messages.append(
                    (self.sometimes(payload, [escaped]).encode(), base_ts + lag)
                )
        return [
            {
                "message_id": index - 5,
                "msg_key": self.random.choice(
                    [None, b"", b"a", b"a", b"\xff", b"\xfe"]
                ),
                "msg_value": value,
                "broker_ts": broker_ts,
            }
            for index, (value, broker_ts) in enumerate(
                self.random.sample(messages, len(messages))
            )
        ]

    def delivery_log(self):
        return self.repeated(
            [
                {
                    "counter": counter,
                    "run_id": self.sometimes(
                        self.random.choice([1, 1, 2, -3]), [counter], 0.01
                    ),
                    "record_id": self.text(f"rec_{self.sometimes(counter, [1]):08d}"),
                    "sent_at": self.moment(),
                    "ok": self.random.random() < 0.7,
                }
                for counter in self.counters()
            ]
        )

    def fault_log(self):
        edge_case_ids = [
            None,
            "non_dict",
            "unknown",
            "rec_00000001",
            "rec_00000001_dup",
        ]
        return self.repeated(
            [
                {
                    "counter": counter,
                    "fault_type": self.random.choice(
                        ["data_gap", "normal", *DEFAULT_WEIGHTS]
                    ),
                    "record_id": self.sometimes(
                        f"rec_{counter:08d}", edge_case_ids, 0.3
                    ),
                    "logged_at": self.moment(),
                }
                for counter in self.counters()
            ]
        )

    def offer_archive(self):
        arrivals = [(counter, self.moment()) for counter in self.counters()]
        return [
            {
                "row_id": counter - 100,
                "batch_id": self.sometimes(received_at.hour - 2, [counter], 0.005),
                "received_at": received_at,
                **self.stored_offer(counter // 2, received_at),
            }
            for counter, received_at in arrivals
        ]

    def outbox(self):
        def maybe_corrupt_utf8(text):
            parts = [
                text.encode(),
                *self.random.choices([*INVALID_UTF8_BYTES, "\ufffdя".encode()], k=3),
            ]
            return self.sometimes(
                parts[0], [b"".join(self.random.sample(parts, 4))], 0.3
            )

        rows = []
        for counter in self.counters():
            offer = self.wire_offer(counter, self.moment())
            name = offer["product_name"]
            offer["product_name"] = None if name is None else maybe_corrupt_utf8(name)
            offer["price_rub"] = self.sometimes(offer["price_rub"], [2**63 - 1], 0.02)
            metadata = {
                "generation_time": self.text("2025-03-09T10:00:00"),
                "version": "1.0",
            }
            offer["_metadata"] = self.sometimes(metadata, [None])
            fields = list(RECORD_FIELDS)
            absent_field_cases = [
                None,
                fields,
                self.random.sample(fields, 3),
                [None, "stock", "stock", "x"],
            ]
            raw_text = self.random.choice(
                [*EDGE_CASE_TEXTS, '{"price_rub": 9000000000, "a": 1}', '{"a": 1,}']
            )
            rows.append(
                {
                    "counter": counter - 50,
                    "payload_kind": self.sometimes("record", NON_RECORD_KINDS, 0.3),
                    "offer": self.sometimes(offer, [None], 0.02),
                    "absent_fields": self.sometimes([], absent_field_cases, 0.3),
                    "raw_bytes": self.sometimes(maybe_corrupt_utf8(raw_text), [None]),
                }
            )
        return rows

    def offer_slots(self):
        return [
            {"counter": counter, "clock": self.moment()} for counter in self.counters()
        ]

    def base_offers(self):
        return [
            {**slot, **self.stored_offer(*slot.values())} for slot in self.offer_slots()
        ]

    def minute_store(self):
        rows = []
        for counter in self.counters():
            base_ts = self.moment()
            rows.append(
                {
                    **self.offer(counter, base_ts),
                    "line_id": counter,
                    "event_time": base_ts.replace(second=0, microsecond=0),
                    "transactions": self.random.choice([0, 1, 2, -1]),
                    "revenue": self.random.choice([0.0, 10.5, 3e9]),
                    "avg_price": self.random.choice([0.0, 5.25]),
                    "anomalies_count": self.random.choice([0, 0, 2]),
                }
            )
        return self.repeated(rows)

    def orders(self):
        return [
            {
                "o_orderkey": counter - 10,
                "o_custkey": self.sometimes(1, [None]),
                "o_orderstatus": self.text("O"),
                "o_totalprice": self.sometimes(10.25, [None, 0.0, -3.5]),
                "o_orderdate": self.sometimes(
                    self.moment().replace(tzinfo=None), [None]
                ),
                "o_orderpriority": self.text("2-HIGH"),
            }
            for counter in self.counters()
        ]


FACT_TABLES = (
    "topic_messages",
    "delivery_log",
    "fault_log",
    "offer_archive",
    "outbox",
    "base_offers",
    "offer_slots",
    "minute_store",
    "orders",
)


def write_edge_case_tables(output_dir: Path, template_dir: str) -> str:
    _copy_static_tables(output_dir, template_dir)
    generator = _EdgeCaseGenerator(
        pq.read_table(f"{template_dir}/product_catalog.parquet").to_pylist()[::60]
    )
    for name in FACT_TABLES:
        rows = getattr(generator, name)()
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], schema)
            pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


def write_empty_tables(output_dir: Path, template_dir: str) -> str:
    _copy_static_tables(output_dir, template_dir)
    for name in FACT_TABLES:
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def _copy_static_tables(output_dir: Path, template_dir: str) -> None:
    for name in STATIC_TABLES:
        shutil.copyfile(
            f"{template_dir}/{name}.parquet", output_dir / f"{name}.parquet"
        )
