"""A small wiki dataset of edge cases. All content, including the corrupt files, is synthetic test data."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from pagesift.sources.tables import SCHEMAS

START = datetime(2025, 3, 3)
LONG_WORD = "donaudampfschifffahrtsgesellschaft"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_WORDS = """river river river river stone stone bridge ferry ferries lantern lanterns observatory orchard winter harbor
    tion ersh oian glass bus toes the and of 1904 half-moon don't Café naïve ΟΔΟΣ ﬁord
    RIVER, (stone) mill weir""".split()
_SEPARATORS = [" "] * 12 + ["  ", "\n\n", "\t", "\x0b", "\f", "\r\n", "\u00a0"]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t ",
    "1904",
    "the of and",
    " river",
    "river \n",
    "river river river river",
    f"{LONG_WORD} abcdefghijklmnopq abcdefghijklmnopqrs {'z' * 5000}",
    "stone{{a|{{b|{{c|{{d}}}}}}ferry}}bridge {{open {{x}}",
    "mill<!-- lantern\n--> <ref>winter</ref> <!-- open <REF>harbor</REF>",
    "[[weir [[Category:Mills]] lantern]] [[[Page 3]]] [[Page 4|stone|bridge]] [[Page 5#Top|]] [[]] [[#x]] {{{mill}}}",
    "[[Category:Canals|key]][[Category:Canals]] [[category:Locks]] [[Category:]] [[Category: Canals]] river",
    "stone " + "mill " * 8 + "bridge " + "weir " * 30 + "bridge of the stone",
    "salt marsh " * 6,
]
QUERIES = [
    None,
    "",
    "  ",
    "to be",
    "1904",
    "zzyzzq",
    "river",
    "river river",
    "RIVER",
    "stone bridge",
    "bridge, Stone!",
    "stone 1904 bridge stone zzyzzq",
    "+stone +bridge -ferry mill",
    "+stone -stone",
    "-river",
    "+zzyzzq river",
    "+the + - ferry",
    "lant* obs* lantern",
    "* 19*",
    "the* t* river",
    "zzy* orchard",
    "ferries buses glasses",
    "café οδος fiord half-moon",
    "salt marsh salt",
    LONG_WORD,
    " ".join(_WORDS),
]


def _generate_text(rng: random.Random, max_words: int = 60) -> str:
    return "".join(
        rng.choice(_WORDS) + rng.choice(_SEPARATORS)
        for _ in range(rng.randint(1, max_words))
    )


def _generate_text_or_edge_case(rng: random.Random) -> str | None:
    return rng.choice(_EDGE_CASE_TEXTS) if rng.random() < 0.25 else _generate_text(rng)


def _generate_articles(rng: random.Random) -> list[tuple]:
    def make_link() -> str:
        suffix = rng.choice(["", "#Part", "|stone ferry", "|the river"])
        return f"[[Page {rng.choice([0, 0, rng.randrange(120)])}{suffix}]]"

    def make_category() -> str:
        return f"[[Category:{rng.choice(['Waterways', 'Canals', 'Locks', 'Gates', 'Mills', 'Étangs', 'Towns'])}]]"

    pages = [
        (None if n % 5 == 0 else f"Stone {n}", text)
        for n, text in enumerate(_EDGE_CASE_TEXTS)
    ]
    pages += [
        (
            f"Page {n % 100}",
            f"{_generate_text(rng)}{make_link()} {make_link() * (n % 3)}{make_category() * (n % 2)}",
        )
        for n in range(105)
    ]
    pages += [(f"Copy {n}", "River ferry [[Page 0]] orchard") for n in range(70)]
    pages += [
        (f"Hop {n}", f"#REDIRECT [[Hop {n + 1}#Part|label]]") for n in range(9)
    ] + [("Hop 9", "mill")]
    pages += [
        ("Ping", "#redirect[[Pong]]"),
        ("Pong", "#ReDirect  [[Ping]]"),
        ("Tail", "#REDIRECT [[Ping]]"),
    ]
    pages += [
        ("Self", "#REDIRECT [[Self]]"),
        ("Lost", "#REDIRECT [[Nowhere]]"),
        ("To lost", "#REDIRECT [[Lost]]"),
    ]
    pages += [
        ("No hop", " #REDIRECT [[Hop 1]]"),
        ("", "#REDIRECT\t[[Hop 1]]"),
        ("To blank", "#REDIRECT [[#Part]]"),
    ]
    category_edges = [("Canals", "Waterways"), ("Locks", "Canals"), ("Gates", "Locks")]
    category_edges += [("Canals", "Gates"), ("Waterways", "Gates")]
    pages += [
        (f"Category:{child}", f"river [[Category:{parent}]]")
        for child, parent in category_edges
    ]

    ids = [-7, 0, 1, 2**32 + 1, 2**53 + 1, *range(10, 5 + len(pages))]
    rng.shuffle(ids)
    timestamps = [
        datetime(2024, 1, 1),
        datetime(2023, 12, 31, 23, 59, 59, 999999),
        START,
        datetime(2019, 6, 30),
    ]
    return [
        (
            page_id,
            title,
            text,
            rng.choice([0, 0, 1, 14]),
            rng.choice([None, 1, 1, 2, page_id]),
            rng.choice(timestamps),
        )
        for page_id, (title, text) in zip(ids, pages, strict=True)
    ]


def _generate_page_edits(rng: random.Random, articles: list[tuple]) -> list[tuple]:
    ids = (
        [row[0] for row in articles[::9]] + [articles[20][0]] * 12 + [9001, 9002, 9003]
    )
    edits = []
    for rev_id in rng.sample(range(1000), 90):
        edited_at = START + timedelta(
            days=rng.choice([0, 3, 3, 6, 12]), hours=rng.choice([0, 0, 2.5])
        )
        operation = rng.choice(["put", "put", "put", "delete", "Delete"])
        received_at = START + timedelta(days=rng.choice([1, 6, 13]), hours=2.5)
        edits.append(
            (
                rev_id,
                rng.choice(ids),
                operation,
                rng.choice([None, "New"]),
                _generate_text_or_edge_case(rng),
                edited_at,
                received_at,
            )
        )
    edits.append(
        (
            1000,
            articles[21][0],
            "put",
            "Same words",
            articles[21][2] + "!",
            START,
            START + timedelta(days=1),
        )
    )
    return edits + edits[::7]


def _generate_search_log(rng: random.Random, page_ids: list[int]) -> list[tuple]:
    typos = [
        "rivr",
        "rievr",
        "stnoe",
        "mil",
        "mlil",
        "x",
        LONG_WORD[2:],
        f"x{LONG_WORD}y",
        "abcdefghijklmnopqr",
    ]
    typos += [
        LONG_WORD.replace("ss", "zz"),
        "cdefghijklmnopq",
        "xxabcdefghijklmnopq",
        "cdefghijklmnopqrs",
        "z" * 4999,
    ]
    gaps = [
        timedelta(minutes=m, microseconds=micros)
        for m in (0, 1, 1, 5, 30)
        for micros in (0, 1)
    ]
    log, last_seen = [], {}
    for search_id in rng.sample(range(10_000), 500):
        user = rng.choice([None, 1, 1, 1, 1, *range(2, 9)])
        last_seen[user] = last_seen.get(
            user, START + timedelta(days=4 + (user or 0) % 3, hours=22)
        ) + rng.choice(gaps)
        query = rng.choice(rng.choice([QUERIES, QUERIES[6:12], typos]))
        clicked_id = rng.choice(
            [None, 777_777, rng.choice(page_ids), rng.choice(page_ids)]
        )
        log.append(
            (
                search_id,
                user,
                query,
                clicked_id,
                last_seen[user],
                START + timedelta(days=rng.randint(8, 20)),
            )
        )
    return log + log[::11]


def json_dump(pages: list[tuple], text_key: str = "content", **json_options) -> str:
    """Serialize ``(id, title, text)`` tuples as a JSON dump."""
    entries = [
        {"id": page_id, "title": title, "revision": {"text": {text_key: text}}}
        for page_id, title, text in pages
    ]
    return json.dumps({"mediawiki": {"page": entries, "version": 0.1}}, **json_options)


def xml_dump(pages: list[tuple]) -> str:
    """Serialize ``(id, title, text)`` tuples as an XML dump, omitting elements for null values."""

    def render_element(name: str, value) -> str:
        text = escape(str(value), {"\r": "&#13;", "\x0b": " ", "\f": " "})
        return "" if value is None else f"<{name}>{text}</{name}>"

    entries = (
        f"<page>{render_element('title', title)}{render_element('id', page_id)}"
        f"<revision><id>5</id>{render_element('text', text)}</revision></page>"
        for page_id, title, text in pages
    )
    return f"<mediawiki>\n{'\n'.join(entries)}\n</mediawiki>"


def _generate_dump_files(rng: random.Random) -> list[tuple]:
    def make_pages() -> list[tuple]:
        ids = [None, 3, 3, 3, 2**32 + 3, *range(4, 20)]
        titles = [None, "", " T & <b> "]
        return [
            (rng.choice(ids), rng.choice(titles), _generate_text_or_edge_case(rng))
            for _ in range(rng.randint(1, 8))
        ]

    malformed_dumps = [
        "",
        " ",
        json_dump(make_pages())[:-9],
        '{"mediawiki": {"page": {"id": 1}}}',
        "[]",
        json_dump(make_pages()) * 2,
    ]
    empty_dumps = ["{}", '{"mediawiki": {"page": null}}', json_dump([])]
    bodies = {
        folder: [
            json_dump(
                make_pages(), indent=rng.choice([None, 2]), ensure_ascii=n % 2 == 0
            )
            for n in range(5)
        ]
        for folder in ("input", "input2", "input3", "legacy", "elsewhere")
    }
    bodies["input"] += (
        malformed_dumps
        + empty_dumps
        + bodies["input"][:1]
        + [json_dump(make_pages(), "__text")]
    )
    bodies["legacy"] += malformed_dumps + [
        json_dump(make_pages(), "__text") for _ in range(3)
    ]
    bodies["xml"] = [xml_dump(make_pages()) for _ in range(4)] + [
        xml_dump(make_pages() * 2)[:-30],
        xml_dump([]),
        "",
    ]
    names = [
        "dump-{}.json",
        "_hidden {}",
        "a%20b+{}:[1].json",
        "../up{}",
        "Ünï{}.json.gz",
    ]
    return [
        (
            f"{folder}/{names[n % 5].format(n)}",
            folder,
            START + timedelta(days=rng.choice([0, 1, 6]), hours=2.5),
            body,
        )
        for folder, files in bodies.items()
        for n, body in enumerate(files)
    ] + [("input/only-bad-day.json", "input", START + timedelta(days=9), "{")]


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    articles = _generate_articles(rng)
    ids = [row[0] for row in articles]
    queries = list(enumerate(QUERIES, -3))
    token_lists = [
        None,
        [],
        [None, "", "River", "river"],
        ["river"] * 40,
        ["lantern", "river", "observatory "],
        ["mill"],
    ]
    return {
        "articles": articles,
        "documents": [(page_id, text) for page_id, _, text, *_ in articles],
        "saved_queries": queries,
        "benchmark": queries,
        "page_edits": _generate_page_edits(rng, articles),
        "search_log": _generate_search_log(rng, ids),
        "dump_files": _generate_dump_files(rng),
        "token_lists": [
            (rng.choice([None, 1, 1, 2**32 + 1, n]), rng.choice(token_lists))
            for n in range(40)
        ],
        "judgments": [
            (
                rng.randrange(-3, len(QUERIES)),
                rng.choice([*ids, 777_777]),
                1,
                rng.choice([None, -1, 0, 0, 1, 2, 3, 4]),
            )
            for _ in range(1500)
        ],
    }


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
