"""Edge-case rows for every rule. All data, including the corrupted text, is synthetic."""

import json

from tests.builders import app, epoch_seconds, player, record, title
from viewlake.events.model import (
    APP_EVENT_SCHEMA,
    APP_EVENTS,
    CSV_EVENT_SCHEMA,
    CSV_LINES,
    STREAM_RECORDS,
    PLAYER_EVENT_SCHEMA,
    PLAYER_EVENTS,
    TITLES,
)
from viewlake.functions.time import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS

INT_MAX = 2**31 - 1

_TIMESTAMPS = [
    "2026-01-26T03:05:26+05:30",
    "2026-01-25T23:59:59.999999-00:01",
    "  2026-01-27 10:00:00  ",
    "2026-01-27",
    "2026-01-27T10:15",
    "1969-12-31T23:59:59.500000+00:00",
    "1500-03-01T12:00:00Z",
    "9999-12-31T23:59:59.999999+00:00",
    "2026-03-08T02:30:00",
    "2026-02-30T10:00:00.000000+00:00",
    "2026",
    "10:15:00",
    "today",
    "",
    None,
]
_LABELS = [
    " PLAY ",
    "Complete",
    "\tplay",
    "a/b=c",
    "100%",
    "ÉCRAN",
    "नई",
    "it's",
    " ",
    "",
    None,
]
_SEARCH_QUERIES = [
    'say "hi",\\ there',
    " Two\r\nLines\t",
    "two lines",
    "😀   ﬁ",
    "",
    " \n ",
]

_APP_ROWS = [
    *[app(ts) for ts in _TIMESTAMPS],
    *[
        app(event_type=label, device_type=label, country=label, title_id=label)
        for label in _LABELS
    ],
    *[
        app(event_type=" Search", search_query=query, country="ZZ")
        for query in _SEARCH_QUERIES
    ],
    *[
        app(position_seconds=seconds, duration_seconds=seconds)
        for seconds in (-1, 0, 5, 600, 3600, 3601, INT_MAX)
    ],
    app(**dict.fromkeys(APP_EVENT_SCHEMA.names[1:])),
    app(user_id="", country=" uk "),
    app(partition_key=None),
    # Three exact duplicates, plus a different row with the same event_id ingested earlier, across a year boundary.
    *[app(event_id="repeated", landed="2026-01-01T00")] * 3,
    app(event_id="repeated", landed="2025-12-31T23", event_type="complete"),
    # Inactivity gaps just under and exactly at the session timeout, spanning midnight.
    app("2026-01-20T23:45:00", user_id="edge", event_type="search"),
    app("2026-01-20T23:55:00", user_id="edge"),
    app("2026-01-21T00:24:59.999999", user_id="edge", event_type="search"),
    app("2026-01-21T00:24:59.999999", user_id="edge"),
    app("2026-01-21T00:54:59.999999", user_id="edge"),
    app("2026-01-21T00:55:00", user_id="edge", event_type="complete"),
]

_PAYLOADS = [
    '{"event_ts": "1769482800", "device_id": "shared", "bitrate_kbps": "800", "errors": ["b", "a", "a", 7, null]}',
    '{"event_ts": 1769482800.5, "device_id": "shared", "bitrate_kbps": 1.5, "errors": "not a list"}',
    '{"event_ts": 1769482800000, "device_id": 12, "bitrate_kbps": "auto", "errors": [["nested"]]}',
    '{"device_id": "", "inner": {"device_id": "hidden", "event_ts": 5}, "errors": []}',
    '{"device_id": "shared"} trailing',
    '[{"device_id": "shared"}]',
    '{"device_id": "cut',
    "{}",
    "",
]

_PLAYER_ROWS = [
    *[
        player(event_ts=ts)
        for ts in (
            0,
            -1,
            MIN_EPOCH_SECONDS + 86_400,
            MIN_EPOCH_SECONDS - 1,
            MAX_EPOCH_SECONDS,
            MAX_EPOCH_SECONDS + 1,
        )
    ],
    *[player(event_ts=ts) for ts in (10**12, 10**13, -(10**12), 2**63 - 1, -(2**63))],
    *[player(event_type=label, device_type=label, country=label) for label in _LABELS],
    *[
        player(playback_position_sec=n, total_duration_sec=n, title_id=9001)
        for n in (-1, 0, INT_MAX, None)
    ],
    *[
        player(None, user_id=-i, raw_payload=payload)
        for i, payload in enumerate(_PAYLOADS)
    ],
    *[player(title_id=title_id) for title_id in (9002, 9003, 9004)],
    player(**dict.fromkeys(PLAYER_EVENT_SCHEMA.names)),
    player(None, landed="2025-12-22T00"),
    *[
        player("2026-01-12T00:00:00", landed=hour)
        for hour in ("2026-01-12T00", "2026-01-12T00", "2026-01-25T03")
    ],
    # Gaps of exactly one hour (spanning midnight) and one hour plus a second, and a start and pause with equal timestamps.
    player("2026-01-20T23:30:00", user_id=-50),
    player("2026-01-21T00:30:00", user_id=-50, event_type="seek "),
    player("2026-01-21T01:30:01", user_id=-50),
    player("2026-01-21T01:30:01", user_id=-50, event_type="PAUSE"),
    player("2026-01-21T02:00:01", user_id=-50, event_type="PLAY_STOP"),
]

_BASE_EVENT = {
    "user_id": 7,
    "event_type": "PLAY_START",
    "event_ts": epoch_seconds("2026-01-27T09:59:00"),
}
_LOG_PAYLOADS = [
    *[
        {
            "user_id": "7",
            "event_ts": "soon",
            "event_timestamp": "junk",
            "event_time": ts,
        }
        for ts in _TIMESTAMPS
    ],
    *[_BASE_EVENT | {"event_ts": ts} for ts in ("-1", 1.5, 10**12, True, None, [1])],
    *[
        _BASE_EVENT | {"duration_sec": n, "position_seconds": n}
        for n in (-7.9, "12.5", 1e3, INT_MAX, INT_MAX + 1, "n/a")
    ],
    _BASE_EVENT
    | {
        "title_id": None,
        "content_id": "12",
        "duration_sec": None,
        "duration_seconds": 30,
    },
    _BASE_EVENT
    | {"User_ID": "other case", "odd name.`x`": 1, "never_filled": None, "huge": 2**64},
    _BASE_EVENT | {"speed": 2, "autoplay": True, "app_version": "6.9"},
    _BASE_EVENT | {"user_id": None, "search_query": _SEARCH_QUERIES[3]},
    json.dumps(_BASE_EVENT, indent=1).replace("\n", "\r\n"),
    f"  {json.dumps(_BASE_EVENT)}\n",
    '{"user_id": "raw\nline break"}',
    f"{json.dumps(_BASE_EVENT)} trailing",
    f"{json.dumps(_BASE_EVENT)},{json.dumps(_BASE_EVENT)}",
    f"{json.dumps(_BASE_EVENT)}]",
    json.dumps(json.dumps(_BASE_EVENT)),
    json.dumps(json.dumps([_BASE_EVENT])),
    json.dumps(json.dumps(_BASE_EVENT)[:-1]),
    [_BASE_EVENT, _BASE_EVENT],
    [1, _BASE_EVENT, None, json.dumps(_BASE_EVENT), [_BASE_EVENT]],
    json.dumps([_BASE_EVENT])[:-1],
    *[
        "{'user_id': 7}",
        '{"user_id": 07}',
        '{"user_id": 7',
        "{}",
        "[]",
        "null",
        "7",
        "true",
        "ping",
        "",
        " \t\r\n",
    ],
]

_LOG_ROWS = [
    *map(record, _LOG_PAYLOADS),
    record(
        _BASE_EVENT | {"speed": 1.25, "autoplay": "true", "app_version": 7},
        "2026-01-29T00:00:00",
    ),
    record(_BASE_EVENT | {"speed": "1.5", "autoplay": 0}, "2026-01-30T23:59:59.999999"),
]

_TITLE_ROWS = [
    title(
        9001,
        title_name=' Commas, "quotes" \\ and\r\nbreaks\n ',
        genre="",
        total_duration_sec=INT_MAX,
    ),
    title(9002, title_name="", genre=None, total_duration_sec=0),
    title(
        9003,
        title_name="#1 Ünïcode\r😀",
        genre="unknown",
        total_duration_sec=None,
        content_type=None,
    ),
]

_HEADER = ",".join(CSV_EVENT_SCHEMA.names)
_CSV_TEXTS = [
    _HEADER,
    _HEADER,
    ",,,,,,,,",
    '#u\\, p ,"a,""b""",""," +5 ",É,null,-0,"\\"',
    "u,p,c,t,9223372036854775808,d,c,2147483648,",
    f"u,p,c,t,1.0,d,c,1e3,{'long ' * 5_000}",
    "too,few",
    ",,,,,,,,,",
    "  ",
    "",
]
_CSV_ROWS = [
    {"file_path": "odd.csv", "line_no": line_no, "line_text": text}
    for line_no, text in enumerate(_CSV_TEXTS, 1)
]

EDGE_CASE_ROWS = {
    APP_EVENTS: _APP_ROWS,
    PLAYER_EVENTS: _PLAYER_ROWS,
    STREAM_RECORDS: _LOG_ROWS,
    CSV_LINES: _CSV_ROWS,
    TITLES: _TITLE_ROWS,
}
