"""Tests for slightly malformed JSON in arrival notifications and bus events. All data and defects are synthetic."""

from datetime import datetime

from daybook.operators.alerts import JOB_STATE_CHANGE, route_events
from daybook.plans.events import evaluate_triggers
from tests.support import create_input_df, values

NOON = datetime(2025, 3, 1, 12)


def test_notification_with_trailing_text_fails_to_parse(spark):
    valid = '{"Records":[{"s3":{"object":{"key":"a_b.csv"}}}]}'
    payloads = [
        f" {valid}\n",
        f'{valid},"x":1',
        '{}},{"x":1',
        f"{valid},1",
        f"{valid}]",
        f"{valid},1],[2",
    ]
    rows = [
        {"event_id": event_id, "received_at": NOON, "payload": payload}
        for event_id, payload in enumerate(payloads)
    ]
    triggers_df = evaluate_triggers(
        create_input_df(spark, "arrival_events", rows),
        create_input_df(spark, "landing_files", []),
    )
    unparsed_rows = [(event_id, None, None) for event_id in range(1, 6)]
    assert values(triggers_df, "event_id", "object_key", "status_code") == [
        (0, "a_b.csv", 404),
        *unparsed_rows,
    ]


def test_routing_accepts_duplicate_json_keys_but_not_trailing_text(spark):
    details = [
        '{"state":"FAILED","job_name":"j"},"x":1',
        '{"state":"FAILED","job_name":"j","m":1,"m":2}',
        '{"state":"RUNNING","job_name":"k","m":{"n":1,"n":2},"state":"FAILED"}',
    ]
    base_event = {
        "event_time": NOON,
        "source": "scheduler",
        "detail_type": JOB_STATE_CHANGE,
    }
    rows = [
        base_event | {"event_id": event_id, "detail": detail}
        for event_id, detail in enumerate(details)
    ]
    routed_df = route_events(create_input_df(spark, "bus_events", rows))
    assert values(routed_df, "event_id", "rule", "job_name") == [
        (1, "job_failed", "j"),
        (2, "job_failed", "k"),
    ]
