from hourcast.operators import incidents
from tests.support import HOUR, parse_ts, create_df, rows

AS_OF = parse_ts("2024-03-08 00:20")


def make_ticket_row(ticket_id, started, ended=None, updated=None, service="mail"):
    return (
        ticket_id,
        service,
        *(text and parse_ts(text) for text in (started, ended, updated)),
    )


def test_recent_incidents_keep_all_matching_dependencies(spark):
    ticket_rows = [
        make_ticket_row("on_bounds", "2024-01-01", None, "2024-03-07 00:20"),
        make_ticket_row("stale", "2024-02-01", None, "2024-03-07 00:19:59"),
        make_ticket_row("old", "2023-12-31 23:59", None, "2024-03-08"),
        make_ticket_row("undated", None, None, "2024-03-08"),
        make_ticket_row("other_case", "2024-02-01", None, "2024-03-08", "Mail"),
        make_ticket_row("no_service", "2024-02-01", None, "2024-03-08", None),
    ]
    dependencies = [("mail", "a"), ("mail", "a"), ("mail", None), (None, "b")]
    recent_df = incidents.get_recent_incidents(
        create_df(spark, "incidents", ticket_rows),
        create_df(spark, "service_processes", dependencies),
        AS_OF,
        parse_ts("2024-01-01"),
    )
    assert rows(recent_df, "ticket_id", "series_id") == [
        ("on_bounds", s) for s in (None, "a", "a")
    ]


def test_volume_impact_sums_hours_overlapping_outage(spark):
    hourly_rows = [
        ("a", parse_ts("2024-02-01") + h * HOUR, float(h), 2.0 * h) for h in range(900)
    ]
    hourly_rows[3] = (*hourly_rows[3][:2], None, 1.0)
    outages = {
        "minutes": ("2024-02-01 01:59", "2024-02-01 02:01"),
        "on_the_hour": ("2024-02-01 02:00", "2024-02-01 05:00"),
        "weeks": ("2024-02-02 10:30", "2024-02-27 03:10"),
        "open": ("2024-03-05 12:00", None),
        "mistyped": ("0224-02-01", "9999-12-31"),
        "before_history": ("2023-01-01", "2023-01-02"),
    }
    ticket_rows = [
        make_ticket_row(name, *times, "2024-03-08") for name, times in outages.items()
    ] + [
        make_ticket_row("minutes", "2024-02-01", None, "2024-03-08"),
        make_ticket_row("weeks", "2024-02-01", "2024-03-01", None),
        make_ticket_row("backwards", "2024-02-02", "2024-02-01"),
        make_ticket_row("never_began", None),
    ]
    expected = []
    for name, (start, end) in outages.items():
        end_ts = parse_ts(end) if end else AS_OF
        volumes = [
            f
            for _, ts, f, _ in hourly_rows
            if f is not None and parse_ts(start) - HOUR < ts < end_ts
        ]
        expected.append(
            (name, "a", len(volumes), sum(volumes), 2 * sum(volumes), sum(volumes))
        )
        expected.append((name, "b", 0, 0, 0, 0))

    dependencies = [("mail", "a"), ("mail", "a"), ("mail", "b"), ("mail", None)]
    impact_df = incidents.compute_volume_impact(
        create_df(spark, "incidents", ticket_rows),
        create_df(spark, "service_processes", dependencies),
        create_df(spark, "hourly_series", hourly_rows),
        AS_OF,
    )
    assert rows(impact_df) == sorted(expected)
