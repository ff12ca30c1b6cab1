"""Generate a small test library that covers edge-case rows. All text is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from inkmill.plans.frequency import BASELINE_AUTHOR, BASELINE_SHELF
from inkmill.sources.library import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
START_TIME = datetime(2024, 3, 1)

COMMON_WORDS = (
    "the of and miss good bad sea ship war storm joy grief calm fear lamp road".split()
)
EDGE_CASE_WORDS = [
    *"_the_ don't o’clock boys' 'tis well-known 1811 3.14 ___ Mr. i.e. Ship WAR".split(),
    "café",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "Éclair",
    "море",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "\N{DESERET CAPITAL LETTER LONG I}x",
    "\N{GRINNING FACE}",
    "a\N{NO-BREAK SPACE}b",
    "\x1e",
    '"Good',
    "(_Bad",
]
WORD_SUFFIXES = [""] * 8 + [
    ",",
    ".",
    ".",
    "!",
    "?",
    '."',
    "?”)",
    "...",
    "  ",
    "\t",
    "\x0b",
    "\r",
]
EDGE_CASE_LINES = [
    *[
        None,
        "",
        "",
        " ",
        "\t ",
        "!",
        ".",
        "Chapter",
        "ChapterChapter",
        "Chapters end. Chapter",
    ],
    *[
        "CHAPTER II",
        "Chapter 3",
        "chapter closes",
        "Chapter One",
        " Chapter 4",
        "CHAPTER",
    ],
]

# (first ord, step) pairs: dense, crossing block boundaries, negative, and at least a block apart.
ORD_SPACINGS = [
    *[(1, 1), (4000, 3), (-9000, 150), (2**33, 1500)],
    *[(-(2**62), 2**54), (5, 2**31), (0, 4096)],
]


def random_line(rng: random.Random) -> str | None:
    """Return a random line of prose, a heading, or an edge case such as a blank or null line."""
    if rng.random() < 0.3:
        return rng.choice(EDGE_CASE_LINES)
    words = (
        (
            rng.choice(EDGE_CASE_WORDS)
            if rng.random() < 0.3
            else COMMON_WORDS[int(len(COMMON_WORDS) * rng.random() ** 2)]
        )
        for _ in range(rng.randint(1, 12))
    )
    return " ".join(word + rng.choice(WORD_SUFFIXES) for word in words)


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        **_generate_book_tables(rng),
        **_generate_lexicon_tables(rng),
        **_generate_topic_tables(rng),
    }
    for table_name in (
        "book_lines",
        "stop_words",
        "sentiment_words",
        "news_terms",
        "study_shares",
    ):
        tables[table_name] += rng.choices(
            tables[table_name], k=len(tables[table_name]) // 5
        )
        rng.shuffle(tables[table_name])
    return tables


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named table's declared schema."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_table_file(folder: Path | str, table_name: str, rows: list[tuple]) -> Path:
    """Write rows to a new Parquet part file in the table's directory and return its path."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(to_arrow_table(table_name, rows), part_file)
    return part_file


def write(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every library table. Tables missing from ``rows_by_table`` are written empty."""
    for table_name in SCHEMAS:
        write_table_file(folder, table_name, rows_by_table.get(table_name, []))
    return str(folder)


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(days=rng.randrange(4), hours=rng.choice([0, 13, 23]))


def _random_text(rng: random.Random) -> str:
    line_end = rng.choice(["\n", "\r\n"])
    lines = [random_line(rng) or "" for _ in range(rng.randint(1, 20))]
    return line_end.join(lines) + rng.choice(["", line_end, line_end * 2])


def _generate_book_tables(rng: random.Random) -> dict[str, list[tuple]]:
    titles = [
        "Tales",
        "Tales",
        "Tales",
        "Log_2",
        "L’Été",
        "",
        None,
        "tales",
        "Two\nLines",
    ]
    authors = [BASELINE_AUTHOR, "Ash", "ASH", "Ash ", None, "Birch"]
    shelves = [BASELINE_SHELF, "Crime", "Travel", None, "a.b"]
    works = [(i, titles[i % 9], authors[i % 6], shelves[i % 5]) for i in range(18)]
    works += [(2**45, "Tales", "Ash", None), (-3, "Tales", "Birch", "Crime")]
    works += [(30, "Stub", "Cedar", "Verse"), (31, "Void", "Dale", None)]
    works += [(32, "Unread", "Elm", None)]
    lines = [
        (30, 1, "Chapter 1 zzz", START_TIME),
        (31, 1, None, START_TIME),
        (41, 1, "", START_TIME),
    ]
    lines += [
        (42, 1, "Chapter", START_TIME),
        (43, 1, "", START_TIME),
        (43, 9999, "", START_TIME),
    ]
    lines += [
        (44, 1, "Never", START_TIME),
        (44, 9999, " not ".join(reversed(COMMON_WORDS)), START_TIME),
    ]
    for work_id in [*range(17), 2**45, -3, 40]:
        first_ord, step = ORD_SPACINGS[work_id % len(ORD_SPACINGS)]
        for index in range(rng.choice([3, 79, 80, 170, 340]) if work_id else 900):
            lines.append(
                (
                    work_id,
                    first_ord + index * step,
                    random_line(rng),
                    _random_timestamp(rng),
                )
            )
    bom = "\N{BYTE ORDER MARK}"
    contents = [None, "", bom, "\n", "\r", f"{bom}{bom}a\r\r\n", "the"]
    contents += [rng.choice(["", bom]) + _random_text(rng) for _ in range(30)]
    file_work_ids = [1, 2, 3, 30, 31, 32, 50, 51]
    files = [
        (i, rng.choice(file_work_ids), _random_timestamp(rng), content)
        for i, content in enumerate(contents)
    ]
    files += [
        (90, 4, START_TIME + timedelta(days=9), bom),
        (91, 5, START_TIME + timedelta(days=9), ""),
    ]
    reading_lists = [
        (1, None, title) for title in ("Tales", "Log_2", "Log_2", "L’Été", "TALES", "")
    ]
    reading_lists += [
        (2, 3, None),
        (2, 3, None),
        (2, 40, None),
        (2, 999, None),
        (3, None, None),
    ]
    reading_lists += [
        (4, None, "Stub"),
        (5, None, "Log_2"),
        (5, None, "Two\nLines"),
        (6, None, "Void"),
    ]
    texts = [None, "", " \n ", "...", *(_random_text(rng) for _ in range(20))]
    languages = ["en", "de", None]
    documents = [
        (i, text, languages[i % 3], None if i % 4 else "web")
        for i, text in enumerate(texts * 2)
    ]
    return {
        "works": works,
        "book_lines": lines,
        "book_files": files,
        "reading_lists": reading_lists,
        "documents": documents,
    }


def _generate_lexicon_tables(rng: random.Random) -> dict[str, list[tuple]]:
    words = [*COMMON_WORDS[2:], "café", "don't", "Good", "sea ", "well-known", "unused"]
    labels_by_lexicon = {
        "polarity": ["negative", "positive", "neutral"],
        "emotion": ["negative", "positive", "joy", "fear", "trust"],
        "finance": ["negative", "positive", "litigious", "uncertainty", "modal"],
    }
    sentiment_words = [
        (rng.choice([*words, None]), label, lexicon)
        for lexicon in labels_by_lexicon
        for label in labels_by_lexicon[lexicon] * 4
    ]
    sentiment_words += [("miss", "negative", "polarity"), (None, "joy", "hollow")]
    stop_words = [("the", "brief"), ("the", "broad"), ("of", "broad")]
    stop_words += [("calm", "press"), ("And", "press")]
    upload_lines = [
        *[
            "",
            "  ",
            "# note",
            " # kept",
            "\t",
            "Word",
            " pad \t JOY ",
            "a\tb\tc",
            "a\t",
            '"q\t2',
        ],
        *["w\t+3", "w\t-0", "w\t6", "w\t2.5", "w\t 5 ", "w\t1\r", "w\t--1"],
        *["Sea", "sea\tpositive", "sea\tpositive", "calm\tjoy", "calm\t-2"],
    ]
    kinds = ["stop", "labelled", "scored", "other"]
    uploads = [
        (10 * i + j, kind, line_end.join(upload_lines) + line_end * j)
        for i, kind in enumerate(kinds)
        for j, line_end in enumerate(["\n", "\r\n"])
    ]
    return {
        "stop_words": [*stop_words, (None, "brief"), (None, "hollow")],
        "sentiment_words": sentiment_words,
        "word_scores": [(rng.choice(words), rng.randint(-5, 5)) for _ in range(16)],
        "lexicon_files": [*uploads, (98, "stop", None), (99, "scored", "")],
    }


def _generate_topic_tables(rng: random.Random) -> dict[str, list[tuple]]:
    terms = [*COMMON_WORDS, *EDGE_CASE_WORDS, "", " sea", "x" * 300, None]
    counts = [1, 1, 1, 2, 3, 9, 0, -1, None]
    news_terms = [
        (doc_id, rng.choice(terms), rng.choice(counts))
        for doc_id in range(30)
        for _ in range(15)
    ]
    news_terms += [(77, None, 4), (77, "sea", 0), (2**40, "sea", 2**33)]
    betas = [0.0, 0.0005, 0.001, 0.02, 0.02, 0.1, 1e-200]
    model_terms = [
        (topic, term, rng.choice(betas))
        for topic in (1, 2, 7)
        for term in (*COMMON_WORDS[1:], "café", "unused")
        if rng.random() < 0.9
    ]
    model_terms += [(9, "sea", 0.0), (1, "the", 0.0), (2, "1811", 1e-290)]
    doc_keys = [
        f"{title}_{chapter}"
        for title in ("A", "B_2", "", "É\n")
        for chapter in range(1, rng.randint(2, 14))
    ]
    doc_keys += ["A", "12", "A_", "A_0", "A_01", "A_1234567890", "A_1\n", "C_999999999"]
    gammas = [None, 0.0, 0.125, 0.25, 0.25, 0.25, 0.375, 1.0]
    study_shares = [
        (study, doc_key, topic, rng.choice(gammas))
        for study in (1, 2, 3)
        for doc_key in doc_keys
        for topic in range(1, 5)
        if rng.random() < 0.95
    ]
    return {
        "news_terms": news_terms,
        "model_terms": model_terms,
        "study_shares": study_shares,
    }
