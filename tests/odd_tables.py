"""Small input tables covering edge cases. All rows, valid or malformed, are synthetic."""

import random
from datetime import UTC, datetime

NAN, INF = float("nan"), float("inf")
LONG_ID = 999_999_999_999_999_999
TERMS = [chr(0x4E00 + i) + chr(0x5E00 + i) for i in range(60)]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def generate_text(seed: int, length: int = 30) -> str:
    return "".join(
        random.Random(seed).choices([*TERMS, "的", "，", " Luma "], k=length)
    )


def make_item(item_id, description, length_s=100, title="片", name=None):
    text_fields = (title, name, description, "a|b", "")
    return (
        item_id,
        "2020-01-01",
        None,
        *text_fields,
        length_s,
        "film",
        "",
        None,
        "HD",
        "0",
    )


def view(
    label, device_id, app_id, time="2024-01-10 08:00:00", name="名", stars=4.5, price=0
):
    view_fields = (
        label,
        device_id,
        app_id,
        "720x1280",
        "en",
        name,
        "",
        None,
        "71",
        time,
        "home",
        "d",
    )
    return (*view_fields, 1, 3, "2023-01-01", stars, None, "f", price, 12, 0, -5)


def make_catalog_line(item_id, description, length="90"):
    return (
        f'{item_id},2024-01-01,"x",t"1,n"2,{description},k"3,f"4,{length},m"5,a"6,l,q,'
    )


LEXICON = [
    *((term, "term") for term in TERMS),
    *(
        (entry, "term")
        for entry in ["山水", "山水画家", " 山水画 ", "C++", "a.b", "Ka片", "片ka"]
    ),
    *(
        (entry, "term")
        for entry in ["", " ", "new york", "\\E", "[^]", "🎬好", "lu", "山水", "和"]
    ),
    *((entry, "stop") for entry in ["的", "。", " THE ", "和", "o'k", "\\"]),
    ("河流", "other"),
]

ITEMS = [
    *(make_item(i, generate_text(i)) for i in range(1, 9)),
    make_item(9, generate_text(1)),
    make_item(10, generate_text(1) + TERMS[0]),
    make_item(11, generate_text(2).upper(), length_s=None),
    make_item(12, generate_text(3), length_s=0),
    make_item(13, None, length_s=-1, title=None),
    make_item(14, "", title=""),
    make_item(15, "的的。和", title="the"),
    make_item(16, "山水山水山水", title=None),
    make_item(
        17,
        "山水画家山水画山水山河流 c++c+ a.b aXb Ka片kab片 片kab New York new  york o'k",
    ),
    make_item(
        18,
        "<p>ÉCOLE é ＨＤ１０８０ x² ½ 𠮷野 🎬好🎬\n\tΟΔΟΣ THEN the \\E\\[^]",
        name="Ö",
    ),
    make_item(19, generate_text(19, 1500)),
    make_item(LONG_ID, generate_text(4)),
]

TIMES = [
    "2024-01-31 12:00:00",
    "2024-01-30 00:00:00",
    "2024-01-18 00:00:00",
    "2024-01-17 23:59:59",
    "2023-12-01 10:00:00",
    "2024-02-01 23:00:00",
    "2024-02-03 12:00:00",
    "1969-12-31 23:59:59",
    "1582-10-10 00:00:00",
    "2023-11-31 10:00:00",
    "2023-12-01 24:00:00",
    "2023-12-01 23:59:60",
    "0000-01-01 00:00:00",
    "2023-12-01T10:00:00",
    "2023-12-1 10:00:00",
    "2023-12-01 10:00:00\n",
    " 2023-12-01 10:00:00",
    "",
    None,
]
USERS = ["u1", "u2", "u3", "U1", "", "unknown", "UNKNOWN", "u:1", None]
DURATIONS = [-1, 0, 10, 11, 50, 51, 99, 100, 101, 2**62, None]

_random = random.Random(0)
_PLAYED_ITEM_IDS = [1, 1, 2, 3, 4, 9, 10, 11, 12, 13, 16, 404, LONG_ID, None]
ACTIONS = [
    tuple(
        _random.choice(values) for values in (USERS, _PLAYED_ITEM_IDS, DURATIONS, TIMES)
    )
    for _ in range(900)
]

OLD = parse_utc("2023-10-01")
NEW = parse_utc("2024-01-20")
FUTURE = parse_utc("2099-01-01")

PROFILE_CELLS = [
    ("u1", "label", "itemID:1", "keyWord:old|score:9", OLD),
    ("u1", "label", "itemID:1", "keyWord:b\ta\t\tb\t𠮷\t～|score:2.5", NEW),
    ("u1", "label", "itemID:01", "keyWord:a|score:7", NEW),
    ("u1", "label", "itemID:2", "keyWord:a|score:1", OLD),
    ("u1", "label", "itemID:2", "keyWord:a|sco", NEW),
    ("u1", "label", "itemID:3", "keyWord:|score:-0.0", FUTURE),
    ("u1", "label", "itemID:4", "keyWord:x|score:y\tk:v\nw|score:1.0E-2", OLD),
    ("u1", "label", f"itemID:{LONG_ID}", "keyWord:A\ta |score:-3", OLD),
    ("u2", "label", "itemID:1", "keyWord:a\tb|score:0", OLD),
    ("u2", "label", "itemID:9", "keyWord:a|score:2.5", OLD),
    ("u2", "label", "itemID:2", "keyWord:a|score:NaN", OLD),
    ("u2", "label", "itemID:3", "keyWord:a|score:1e999", OLD),
    ("u2", "label", "itemID:4", "keyWord:a|score:1\n", OLD),
    ("u2", "label", "itemID:x", "keyWord:a|score:1", OLD),
    ("u2", "label", "city", "not a place", NEW),
    ("u:1", "label", "itemID:1", "keyWord:z|score:4", OLD),
    ("", "label", "itemID:2", "keyWord:z|score:4", OLD),
    ("u9", "label", "itemID:", "", OLD),
    ("u1", "info", "province", "旧省", OLD),
    ("u1", "info", "province", "新省 ", NEW),
    ("u1", "info", "city", "市", FUTURE),
    ("u3", "info", "city", "市", OLD),
    ("u3", "info", "itemID:1", "keyWord:a|score:1", OLD),
]

SIMILAR_CELLS = [
    ("1", "similar", "2", "0.5", OLD),
    ("1", "similar", "2", "1.5", NEW),
    ("01", "similar", "002", "1.25", NEW),
    ("1", "similar", "1", "0.0", OLD),
    ("1", "similar", "9", "1.9", FUTURE),
    ("1", "similar", "404", "far", OLD),
    ("2", "similar", "1", "1e999", OLD),
    ("2", "similar", "404", "", OLD),
    ("2", "similar", "3", "-7E+1", OLD),
    ("3", "similar", str(LONG_ID), ".5", OLD),
    ("4", "similar", "5", "1", OLD),
    ("5", "similar", "6", "1", OLD),
    ("3", "similar", f"{LONG_ID}9", "1", OLD),
    (" 3", "similar", "1", "1", OLD),
    ("3", "similar", "１", "1", OLD),
    ("3", "other", "4", "1", OLD),
]

RECALL_CELLS = [
    ("u1", "history", "item", "2||x| 3|002", OLD),
    ("u1", "history", "item", "2|404", NEW),
    ("u2", "history", "stray", "1|-1|9\n", OLD),
    ("u3", "history", "item", "", OLD),
    ("u1", "als", "item", "1|2|9|9", NEW),
    ("u1", "content", "item", f"1|3|{LONG_ID}", NEW),
    ("u1", "online", "item", "4", parse_utc("2024-01-02 00:00:00")),
    ("u2", "online", "stray", "4|1|404", parse_utc("2024-01-02 00:00:00.001")),
    ("u3", "als", "item", "1|9", FUTURE),
    ("u4", "content", "item", "1", NEW),
    ("u4", "other", "item", "7", OLD),
]

PAYLOADS = [
    *(f"{sn},{item_id},{seconds}" for sn, item_id, seconds, _ in ACTIONS[:150]),
    *[
        "u1,0001,051",
        "u1,1,51,extra",
        "u1,1,51",
        "u1,1,51",
        "u1,1",
        "u1, 1,99",
        "u1,1,99\n",
    ],
    *["u1,1,60.5", '"u,1",1,99', f"u1,{LONG_ID}9,99", "u1，1，99", ",,", "", None],
]
MESSAGES = [
    (
        n // 2,
        n % 2,
        parse_utc(f"2024-02-0{1 + n % 2} {n * 7 % 3:02d}:{n % 60:02d}:59.999"),
        payload,
    )
    for n, payload in enumerate(PAYLOADS)
]

FEEDS = {
    "catalog": [
        "id,create,air,title,name,desc,keywords,focus,length,model,area,lang,quality,3d",
        make_catalog_line(1, 'first, "delivery",,'),
        make_catalog_line("001", "", length=" 5"),
        make_catalog_line(500, generate_text(7)),
        make_catalog_line(500, generate_text(1), length="-1"),
        f"501,,,片,,{generate_text(2)},,,,,,,,",
        make_catalog_line(502, "山水"),
        make_catalog_line(f"{LONG_ID}9", "x"),
        "503,,,,,,,,,,,,",
        "",
    ],
    "play_log": [
        *(f"u1,1,name,30,{time},home,s1" for time in TIMES),
        "unknown,007,,-1,2024-02-01 23:59:59,,",
        "unknown,007,,-1,2024-02-01 23:59:59,,",
        "u2,2,n,5,2024-02-02 00:00:00,home,s,more,fields",
        ",1,n,5,2024-02-02 00:00:00,home,s",
        "u2,-2,n,5,2024-02-02 00:00:00,home,s",
        "u2,2,n,5.0,2024-02-02 00:00:00,home,s",
        "u2,2,n,5,2024-02-02 00:00:00,home",
        "u2,",
        "u2",
        "",
    ],
    "points": [
        *["1 1:2 2:3 3:4", "  -2.5e0   1:0  7:-1E-3 ", "3", "1 999999999:1", "1 01:1"],
        *[
            "",
            "   ",
            "# note",
            " # note",
            "x 1:1",
            "1e999 1:1",
            "1 0:1",
            "1 2:1 2:1",
            "1 3:1 2:1",
        ],
        *[
            "1 1:",
            "1 :1",
            "1 1",
            "1 1:1:1",
            "1 1:NaN",
            "1 1:1e999",
            "1\t1:1",
            "1 1000000000:1",
        ],
    ],
    "samples": [
        *[
            "1\ta:1;b:0;a:2",
            "1\tb;a",
            "-1\ta:1;;:1;c:1:2\tmore",
            "-1\t A:1;a\r:1;x\ny",
            "1\t𠮷;～",
        ],
        *[
            "1\tb;a",
            "1 a:1",
            "0\ta:1",
            "+1\ta:1",
            " 1\ta:1",
            "1\t",
            "1\t:1;;",
            "\t",
            "",
        ],
    ],
}
_LINES = [(feed, line) for feed, lines in FEEDS.items() for line in lines]

EDGE_CASE_TABLES = {
    "item_info": ITEMS,
    "user_action": ACTIONS + ACTIONS[:40],
    "user_info": [
        ("u1", "甲省", "乙市"),
        ("u1", "甲省", "乙市"),
        ("u1", "丁省", "龙市"),
        ("u2", None, "市 "),
        ("u2", "", None),
        ("unknown", None, None),
        ("", "省", "市"),
        (None, "省", "市"),
    ],
    "watch_messages": MESSAGES,
    "profile_cells": PROFILE_CELLS,
    "similar_cells": SIMILAR_CELLS,
    "recall_cells": RECALL_CELLS,
    "text_lines": [(i * 3, feed, line) for i, (feed, line) in enumerate(_LINES)],
    "app_views": [
        view("1", "d1", "a1"),
        view("1", "d1", "a1"),
        view("-1", "d1", "a2", name="x:y;z\t\r\n", stars=2.675, price=None),
        view("-1", "d2", "", stars=NAN),
        view("1", "d3", "a:1", stars=-0.001, time="2024-01-32 00:00:00"),
        view("1", None, "a1", stars=INF, time=None),
        view("1", "d1", "a1", stars=1.005, time="2024-01-25 00:00:00"),
        view("-1", "d1", "a1", stars=1.005, time="2024-01-26 00:00:00"),
        view("-1", "d9", "a9", stars=None, time="2024-01-30 00:00:00"),
        view("-1", "d9", "a9", stars=None, time="2024-01-30 00:00:00"),
        view("0", "d1", "a1"),
        view(None, "d1", "a1"),
        view("1", "d1", None),
    ],
    "app_downloads": [
        ("d1", "a1,a2,,a2, a3", "phone", None),
        ("d1", "a:4,a;4", "Phone", "tier1"),
        ("d2", "", "", ""),
        ("d3", None, None, None),
        (None, "a1", "phone", "tier2"),
    ],
    "lexicon": LEXICON,
    "word_model": [
        *((term, [0.1 * (i % 5), -0.05, 0.3]) for i, term in enumerate(TERMS[:50])),
        (TERMS[50], []),
        (TERMS[51], [0.5, None]),
        (TERMS[52], [0.5, NAN]),
        (TERMS[53], [INF, -INF]),
        (TERMS[54], [0.5, -0.5]),
        ("LUMA", [9.0]),
    ],
}
