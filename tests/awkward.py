"""Random test tables with frequent edge cases. All data, including the corrupt CSV lines, is synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta

from amberline.schemas import EVENTS, LONG_KRIS, VOLUME
from tests.building import DEFAULT_SLICE, make_calendar, to_csv_line

_EVENT_TYPES = [
    *["Incident"] * 5,
    *["Complaint", "Overdue Task", "KYC Review Overdue"] * 2,
    "Processing Error",
    "High-Risk Transaction",
    "Reconciliation Break",
    "Limit Breach",
    "Data Quality Issue",
    "incident",
    None,
]
_OTHER_SLICE_VALUES = {
    "region": ["South", "", None],
    "booking_location": ["Summit", "Summit", "harbour ", "\U0001f30b", "Ａ", "", None],
    "team": ['Tax, "Fees"', "", None],
    "product": ["Épargne", "Épargne", None],
}
_NOTES = ["Outage", "Outage", "Slip", "", None, ' a, "b"\\ ', "two\nlines\r\n", "\\N"]
_EDGE_CASE_DATES = [
    None,
    date(1970, 1, 1),
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2099, 12, 31),
]
_INT_MAX = 2**31 - 1
_BAD_FIELDS = [
    *[
        '""',
        '"7"',
        '"a"b',
        'a"b',
        '"',
        " 1",
        "+1",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "NaN",
        "٣",
        "-0",
        "007",
    ],
    *[
        "2147483648",
        "-2147483648",
        "12345678901234567",
        "2025-02-30",
        "2025-1-5",
        "0000-01-01",
    ],
    *['"2025-03-01"', "2025-03-01 ", "1\n", "", ","],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    events = [generator.event(f"E{n}") for n in range(900)]
    events += [
        generator.choice(events[:9]) | generator.origin(f"copy{n}") for n in range(20)
    ]
    volume = [generator.volume() for _ in range(500)]
    # The date dimension omits February and the last days of every month.
    days = [
        row
        for row in make_calendar("2024-11-15", "2026-01-20")
        if row["date"].month != 2
    ]
    return {
        "fact_events_raw": events,
        "fact_volume_daily": volume + volume[:25],
        "dim_date": [
            row | {"week": generator.choice([1, None])}
            for row in days
            if row["date"].day < 30
        ],
        "dim_booking_location": [
            DEFAULT_SLICE,
            {"booking_location": "Summit"},
            {"booking_location": "", "region": ""},
        ],
        "dim_team": [DEFAULT_SLICE, {"team": 'Tax, "Fees"'}],
        "dim_product": [DEFAULT_SLICE, {"product": "Épargne"}, {"product": ""}],
        "kri_thresholds": [
            generator.threshold(f"KRI_{n:02}") for n in range(1, 15) if n != 9
        ],
        "kri_threshold_history": [generator.threshold_version(n) for n in range(60)],
        "event_feed": generator.feed(
            [generator.revision(events[:60]) for _ in range(400)]
        ),
        "volume_feed": generator.feed(
            [generator.volume() for _ in range(90)] + volume[:10]
        ),
        "inbox_lines": generator.lines(),
        "affiliate_kris": [generator.affiliate_row() for _ in range(120)],
        "event_losses": [generator.posting(n) for n in range(700)],
    }


class _EdgeCaseGenerator(random.Random):
    def posting(self, posting_id: int) -> dict:
        event_id = self.choice(
            [None, "unknown", "E1", *(f"E{self.randrange(900)}" for _ in range(9))]
        )
        loss = self.choice([None, "0", "-80.25", "12.50", "900", "9999999999999999.99"])
        return {
            "posting_id": posting_id,
            "event_id": event_id,
            "posted_date": self.day(),
            "loss_chf": loss,
        }

    def day(self) -> date | None:
        if self.random() < 0.06:
            return self.choice(_EDGE_CASE_DATES)
        month = self.randrange(9, 26)
        return date(2024 + month // 12, month % 12 + 1, 1) + timedelta(
            self.choice([-2, -1, 0, 1, 14])
        )

    def later(self, base_date: date | None) -> date | None:
        offset = self.choice([None, None, -40, -1, 0, 1, 2, 29, 30, 31, 60, 400])
        return (
            base_date + timedelta(offset)
            if base_date and offset is not None
            else self.choice([None, None, self.day()])
        )

    def slice(self) -> dict:
        return {
            key: (
                self.choice(alternatives) if self.random() < 0.2 else DEFAULT_SLICE[key]
            )
            for key, alternatives in _OTHER_SLICE_VALUES.items()
        }

    def origin(self, event_id: str | None) -> dict:
        return {
            "event_id": event_id,
            "source_system": self.choice(["Desk", "Ledger", "", None]),
        }

    def event(self, event_id: str | None) -> dict:
        event_date = self.day()
        return {
            **self.origin(event_id),
            **self.slice(),
            "event_type": self.choice(_EVENT_TYPES),
            "event_date": event_date,
            "close_date": self.later(event_date),
            "due_date": self.later(event_date),
            "status": self.choice(
                ["Closed", "Closed", "Closed", "closed", "Open", None]
            ),
            "severity": self.choice(
                ["Low", "Low", "Low", "High", "Critical", "HIGH", None]
            ),
            "root_cause": self.choice(_NOTES),
            "amount_chf": self.choice(
                [None, None, "0.00", "12.34", "-5.00", "250000.00", "250000.01"]
            ),
            "is_repeat": self.choice([0, 1, 2, None]),
            "mandatory_fields_missing_count": self.choice([0, 0, 0, 0, 3, -1, None]),
            "sla_days": self.choice(
                [0, 1, 30, 30, 31, -5, _INT_MAX, -_INT_MAX - 1, None]
            ),
            "is_substantiated": self.choice([0, 1, 1, 2, -1, -_INT_MAX - 1, None]),
            "client_segment": self.choice(["Retail", None]),
        }

    def revision(self, existing_events: list[dict]) -> dict:
        """Generate an event feed record. A third are versions of a single event, many of them duplicates."""
        if self.random() < 1 / 3:
            return existing_events[0] | self.choice([{}, {}, {"status": "Reopened"}])
        base_event = self.choice(existing_events)
        new_id = self.choice(
            [base_event["event_id"], f"N{self.randrange(70)}", "", None]
        )
        closed_event = base_event | {"close_date": self.day()}
        return self.choice(
            [base_event, closed_event, self.event(new_id), self.event(new_id)]
        )

    def volume(self) -> dict:
        counts = [1000, 1000, 500, 57, 0, -2000, None]
        return self.slice() | {
            "date": self.day(),
            "transactions_count": (
                _INT_MAX if self.random() < 0.02 else self.choice(counts)
            ),
            "clients_count": self.choice(counts),
        }

    def threshold(self, kri_id: str | None) -> dict:
        row = {
            "kri_id": kri_id,
            "greenmax": self.choice([0.0, 0.0, 0.5, 1.0, -1.0]),
            "ambermax": self.choice([0.25, 1.0, 2.0, 10.0, math.inf]),
            "weight": self.choice(
                ["0.1", "0.1", "0.2", "0.0333", "0.05", "0", "-0.02"]
            ),
        }
        invalid_field = self.choice(
            [{"greenmax": math.nan}, {"ambermax": None}, {"weight": None}]
        )
        return row | invalid_field if self.random() < 0.15 else row

    def threshold_version(self, version_id: int) -> dict:
        kri_id = self.choice(["KRI_01", "KRI_02", "KRI_06", "KRI_13", "kri_03", None])
        valid_from = self.choice(
            [None, "2025-01-31", "2025-03-01", "2025-03-15", "2025-07-01", "2025-09-30"]
        )
        return self.threshold(kri_id) | {
            "version_id": version_id,
            "valid_from": valid_from,
        }

    def feed(self, rows: list[dict]) -> list[dict]:
        start = datetime(2025, 10, 1, tzinfo=UTC)
        arrival_times = (start + timedelta(hours=self.randrange(99)) for _ in rows)
        deliveries = [
            row
            | {
                "delivery_id": n,
                "file_name": "sent.csv",
                "received_at": next(arrival_times),
            }
            for n, row in enumerate(rows, start=-5)
        ]
        deliveries += self.choices(deliveries, k=len(rows) // 5)
        self.shuffle(deliveries)
        return deliveries

    def affiliate_row(self) -> dict:
        values = self.choice(
            [[None], [0.0, 0.5, 1.0, 2.0, 1e6, -3.0, math.nan, math.inf, None]]
        )
        key = self.slice() | {"year_month": self.day()}
        return key | {f"kri_{n:02}": self.choice(values) for n in range(1, 14)}

    def record(self, layout: str) -> str:
        if layout == "events":
            event_id = self.choice(
                [f"L{self.randrange(2000)}"] * 40 + ["E1", "L1", "", None]
            )
            return to_csv_line(EVENTS, self.event(event_id))
        if layout == "volume":
            return to_csv_line(VOLUME, self.volume())
        kri_fields = {
            "year_month": self.day(),
            "kri_id": self.choice(
                ["KRI_01", "KRI_02", "KRI_09", "KRI_13", "KRI_14", "kri_01", None]
            ),
            "value": self.choice(["0", "0.5", "2.000", "-1", "99.25", None]),
        }
        return to_csv_line(LONG_KRIS, self.slice() | kri_fields)

    def corrupted(self, text: str) -> str:
        fields = text.split(",")
        fields[self.randrange(len(fields))] = self.choice(_BAD_FIELDS)
        return self.choice([",".join(fields)] * 8 + ["", text[: len(text) // 2]])

    def lines(self) -> list[dict]:
        lines = []
        for chunk_index in range(60):
            layout = self.choice(["events", "events", "volume", "kri_long", "Events"])
            corruption_rate = self.choice([0, 0, 0.7])
            for line_no in range(1, self.choice([2, 8, 80 if corruption_rate else 15])):
                text = self.record(layout)
                lines.append(
                    {
                        "line_id": len(lines),
                        "file_name": f"file{chunk_index // 2}.csv",
                        "layout": layout,
                        "line_no": line_no,
                        "line_text": (
                            self.corrupted(text)
                            if self.random() < corruption_rate
                            else text
                        ),
                    }
                )
        return lines
