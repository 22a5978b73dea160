"""Small synthetic test tables with a high density of edge cases.

Values are sampled from short lists, so ties, duplicates, nulls and boundary values are common.
Each table is also skewed towards one hot key.
"""

import random
from datetime import date, timedelta
from xml.sax.saxutils import escape

from tallyforge.plans.power.readings import SENSOR_COLUMNS
from tallyforge.sources.tables import TABLE_SCHEMAS
from tests.support import NAN, utc

PUBLISHERS = [
    "Acme",
    "Acme",
    "Acme",
    "acme",
    "Acme ",
    "Zénith",
    "\U0001f3ae",
    "Ａ",
    None,
]
DAYS = [
    "2000-12-31",
    "2001-01-01",
    "2002-06-15",
    "2003-02-28",
    "2010-12-31",
    "2011-01-01",
]
TAGS = ["Goal", "Accurate", "Not accurate", "Own goal", "Header"]
EVENT_TYPES = [
    ("Pass", "Short pass"),
    ("Shot", "Kicked shot"),
    ("Save attempt", "Dive"),
    ("Foul", "Trip"),
]
TEXT_FRAGMENTS = [
    *(
        "apple",
        "Apple,",
        "BANANA",
        "(cherry)",
        "apple.pie",
        "damson!",
        "elder",
        "elder",
        "elder",
    ),
    *(
        "mayor",
        "March",
        "springs",
        "four",
        "don't",
        "naïve",
        "five5",
        "tab\tbed",
        "ending\r",
    ),
    *("\N{KELVIN SIGN}elvin", "İstanbul", "no\N{NO-BREAK SPACE}break"),
    *("", "...", "\n", "<ref>", "a&b", "слово"),
    *(
        "[[T1]]",
        "[[ 1984 |year]]",
        "[[Oak#bark]]",
        "[[oak]]",
        "[[[Elm]]]",
        "[[Nowhere]]",
    ),
]
TITLES = ["T1", "1984", "Oak", "Elm", "Fir & Pine", "Ash", "Yew", None]
REVISION_TIMES = [
    "2025-01-31T23:59:59",
    "2025-02-01T00:00:00",
    "2025-03-30T01:30:00",
    None,
]


def _add_duplicates_and_skew(rng, rows):
    """Duplicate some rows, repeat one until it is about a third of the table, and shuffle."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _generate_game(rng):
    sales_values = [0.0, 0.005, 0.01, 0.1, 0.25, 1.0, -0.3, NAN, None]
    return {
        "title": rng.choice(
            [*(f"Game {number}" for number in range(25)), "A | B", "C\\", None]
        ),
        "console": rng.choice(["PS2", "PS2", "ps2", "Box", None]),
        "genre": rng.choice(["Action", "Action", "Puzzle", None]),
        "publisher": rng.choice(PUBLISHERS),
        "developer": rng.choice(["Lab", " Lab", "#1", None]),
        **{
            f"{region}_sales": rng.choice(sales_values)
            for region in ("na", "jp", "pal", "other")
        },
        "release_date": rng.choice([*map(date.fromisoformat, DAYS), None]),
    }


def _generate_sales_line(rng):
    fields = [
        "" if value is None else str(value) for value in _generate_game(rng).values()
    ]
    fields = [
        f'"{field}"' if "|" in field else field.replace("nan", "NaN")
        for field in fields
    ]
    corruption_case = rng.randrange(20)
    if corruption_case < 2:
        fields[rng.randrange(5, 9)] = rng.choice(
            ["N/A", "0,25", "3d", "1e-2", "+.5", "-", '""']
        )
    elif corruption_case < 4:
        fields[9] = rng.choice(
            ["TBA", "2007-02-30", "2007", "2007-2-3", "2007-02-03 10:00"]
        )
    wrong_length_fields = {
        4: fields[: rng.randrange(1, 10)],
        5: [*fields, "more"],
        6: [*fields, ""],
    }
    line = "|".join(wrong_length_fields.get(corruption_case, fields))
    return (
        rng.choice([None, "", "  ", "|" * 9, "|".join(_generate_game(rng))])
        if corruption_case == 7
        else line
    )


def _generate_sales_lines(rng):
    header = "|".join(TABLE_SCHEMAS["game_sales"])
    rows = [
        {"file_id": file_id, "line_no": line_no, "raw_line": _generate_sales_line(rng)}
        for file_id, end_line in ((1, 40), (2, 300), (6, 60))
        for line_no in range(2, end_line)
    ]
    headers = ((1, header), (2, None), (7, header))
    rows += [
        {"file_id": file_id, "line_no": 1, "raw_line": text}
        for file_id, text in headers
    ]
    return rng.sample(rows, len(rows))


def _generate_position(rng):
    coordinates = [
        0.0,
        9.999,
        10.0,
        50.0,
        50.0,
        95.0,
        95.0,
        100.0,
        100.5,
        -1.0,
        NAN,
        None,
    ]
    return rng.choice(
        [None, *[{"x": rng.choice(coordinates), "y": rng.choice(coordinates)}] * 12]
    )


def _generate_match_events(rng):
    tag_lists = [
        *[["Accurate"]] * 4,
        *[["Goal", "Accurate"], ["Goal", "Not accurate"]] * 2,
        *(
            ["Accurate", "Goal", "Goal", None],
            ["Own goal"],
            ["Own goal", "Goal", "Accurate"],
        ),
        *(["Goal", None], ["goal", "Accurate "], ["Header", "Header"], [], None),
    ]
    competitions = [
        "Spanish La Liga",
        "Spanish La Liga",
        "Italian Serie A",
        "Coupe/É=1",
        "",
    ]
    event_ids = iter(rng.sample(range(100_000), 5000))
    rows = []
    for match_id in range(60):
        region = rng.choice("AAABC")
        home, away = (f"{region}{rng.randrange(6)}" for _ in range(2))
        match = {
            "competition": rng.choice(competitions),
            "season": rng.choice(["2016-2017", "2017-2018"]),
            "home_team": home,
            "away_team": away if match_id else "Visitors",
        }
        for _ in range(rng.randrange(1, 30) if match_id else 700):
            event_name, sub_event = rng.choice(
                [*EVENT_TYPES, *EVENT_TYPES[:3], EVENT_TYPES[0], ("Duel", "")]
            )
            details = match | {
                "event_name": event_name,
                "sub_event": sub_event,
                "event_team": rng.choice(
                    [home, match["away_team"]] * 8 + [home.lower()]
                ),
                "event_player_id": rng.choice(
                    [0, *range(ord(region) * 20, ord(region) * 20 + 12)]
                ),
                "event_period": rng.choice(["1H", "1H", "1H", "2H", "2H", "ET"]),
                "event_time": rng.choice(
                    [
                        0.0,
                        2.5,
                        5.0,
                        5.5,
                        899.9,
                        900.0,
                        2700.0,
                        -1.0,
                        NAN,
                        rng.uniform(0, 3000),
                    ]
                ),
                "tags": rng.choice(tag_lists),
                "start_position": _generate_position(rng),
                "end_position": _generate_position(rng),
            }
            details = {
                name: value for name, value in details.items() if rng.random() > 0.02
            }
            rows.append({"event_id": next(event_ids), "match_id": match_id, **details})
    rows.append({"event_id": next(event_ids), "match_id": 99, "event_team": "Loners"})
    return _add_duplicates_and_skew(rng, rows)


def _generate_players(rng):
    return [
        {
            "player_id": player_id,
            "first_name": rng.choice(["Ana", "Ana", "Émile", " Bo", "", None]),
            "last_name": rng.choice(["Roe", "Roe", "Doe", None]),
            "birth_area": rng.choice(["North", None]),
            "player_role": rng.choice(["Goalkeeper", "goalkeeper", "Forward", None]),
        }
        for player_id in range(1300, 1360)
        if player_id % 7
    ]


def _generate_text(rng):
    text = " ".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([1, 4, 30, 400])))
    return rng.choice([text] * 8 + ["", None])


def _generate_article_pages(rng):
    rows = []
    for page_id in range(40):
        timestamp = rng.choice(REVISION_TIMES)
        revision = {
            "timestamp": timestamp and utc(timestamp),
            "text": _generate_text(rng),
        }
        revision = rng.choice([revision] * 12 + [None])
        rows.append(
            {"page_id": page_id, "title": rng.choice(TITLES), "revision": revision}
        )
    return _add_duplicates_and_skew(rng, rows)


def _format_element(name, value):
    content = escape(str(value), {"\r": "&#13;"})
    return "" if value is None else f"<{name}>{content}</{name}>"


def _generate_page_element(rng):
    timestamp = rng.choice([*(ts and f"{ts}Z" for ts in REVISION_TIMES), "unknown"])
    revision = (
        _format_element("id", 7)
        + _format_element("timestamp", timestamp)
        + _format_element("text", _generate_text(rng))
    )
    revision = rng.choice([f"<revision>{revision}</revision>"] * 12 + [""])
    page_id = rng.choice([*range(25, 55), *[30] * 15, "x", None])
    title = _format_element("title", rng.choice(TITLES))
    return f"<page>{title}{_format_element('id', page_id)}{revision}</page>"


def _generate_article_exports(rng):
    documents = [
        f"<export>{''.join(_generate_page_element(rng) for _ in range(num_pages))}</export>\n"
        for num_pages in (3, 40, 0, *rng.choices(range(1, 6), k=15))
    ]
    documents += [
        None,
        " \n",
        documents[0][:-15],
        documents[0].removesuffix("</export>\n"),
    ]
    return [
        {"export_id": export_id, "xml_text": text}
        for export_id, text in enumerate(documents)
    ]


def _generate_power_readings(rng):
    # The intervals cross midnight, month end, the start of a weekend and the end of DST.
    intervals = [
        (1, f"2025-{day}T21:30:00", 220) for day in ("05-02", "05-31", "09-30", "10-25")
    ]
    intervals += [(2, "2025-06-09T23:00:00", 120), (2, "2025-10-26T20:30:00", 120)]
    intervals += [(3, "2025-07-05T12:00:00", 1)]
    intervals += [(4, f"2025-10-{day}T06:57:00", 6) for day in range(20, 32)]
    rows = []
    for building_id, start, num_readings in intervals:
        timestamp = utc(start)
        values = dict.fromkeys(SENSOR_COLUMNS, 1000.0)
        for _ in range(num_readings):
            for sensor in rng.sample(SENSOR_COLUMNS, 2):
                values[sensor] = rng.choice(
                    [0.0, -5.5, 999.9, 1000.0, 1200.3, 2500.0, 7000.0]
                )
            row = {"building_id": building_id, "measured_at": timestamp, **values}
            row[rng.choice(SENSOR_COLUMNS)] += rng.choice([0.0] * 40 + [90_000.0, NAN])
            row |= rng.choice(
                [{}] * 60
                + [{rng.choice(SENSOR_COLUMNS): None}, dict.fromkeys(SENSOR_COLUMNS)]
            )
            # Building 2 has a constant sensor; building 4 has low load on a Wednesday and the weekend.
            ventilation = 3000.0 if timestamp.day in (22, 25, 26) else 9000.0
            overrides = {2: {"humidity": 50.0}, 4: {"power_ventilation": ventilation}}
            rows.append(row | overrides.get(building_id, {}))
            timestamp += timedelta(
                seconds=rng.choice([60] * 90 + [30, 60.5, 120, 300, 360, 420])
            )
    return _add_duplicates_and_skew(rng, rows)


def generate_edge_case_tables(seed):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "game_sales": _add_duplicates_and_skew(
            rng, [_generate_game(rng) for _ in range(150)]
        ),
        "game_sales_lines": _generate_sales_lines(rng),
        "match_events": _generate_match_events(rng),
        "players": _generate_players(rng),
        "event_kinds": [
            {"kind_id": kind_id, "event_name": name, "sub_event": sub_event}
            for kind_id, (name, sub_event) in enumerate([*EVENT_TYPES, EVENT_TYPES[0]])
        ],
        "tag_names": [
            {"tag_id": tag_id, "tag_name": name}
            for tag_id, name in enumerate([*TAGS, TAGS[0]])
        ],
        "article_pages": _generate_article_pages(rng),
        "article_exports": _generate_article_exports(rng),
        "power_readings": _generate_power_readings(rng),
    }
