"""Declared schemas of the raw tables, so that no job depends on what a file happens to say."""

from __future__ import annotations

_MESSAGES = "msg_id bigint, arrival_ts timestamp, value string"
_IMAGE = "struct<id: bigint, name: string, age: int>"

SCHEMAS = {
    "car_sightings": _MESSAGES,
    "order_messages": _MESSAGES,
    "pay_messages": _MESSAGES,
    "sensor_readings": "seq bigint, ingest_ts timestamp, id string, ts bigint, vc int",
    "access_lines": "line_id bigint, line string",
    "text_lines": "line_id bigint, line string",
    "login_events": "event_id bigint, user_id string, status string, login_time string",
    "card_activity": "event_id bigint, ts timestamp, card_id string, location string, action string",
    "page_visits": "visit_id bigint, ts timestamp, user_id bigint, page string, action string, status string",
    "cdc_changes": f"topic string, before {_IMAGE}, after {_IMAGE}, source struct<db: string, table: string, "
                   "file: string, pos: bigint, row: int, ts_ms: bigint>, op string, ts_ms bigint",
    "monitors": "monitor_id string, road_id string, area_id string, limit_speed double, version int",
    "action_rules": "rule string, keyword string, valid_from timestamp",
}
