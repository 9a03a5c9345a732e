"""Small edge-case input tables. All data is synthetic, including the malformed text."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<smallint>": pa.list_(pa.int16()),
    "array<float>": pa.list_(pa.float32()),
}
START_TIME = datetime(2020, 1, 1, tzinfo=UTC)
HUGE_ID = 2**62 + 1

EDGE_CASE_NAMES = [
    None,
    "",
    "NA",
    "null",
    "  padded  ",
    'a "quoted", comma',
    '"',
    '""',
    "back\\slash\\",
    'both \\" of them',
    "two\nlines",
    "carriage\rreturn",
    "windows\r\nline",
    "#hash",
    'zero \0 "byte"',
    "\ttab\t",
    "\ufeffmarked",
    "Ёлка 🎄",
]


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each list of rows to ``<name>.parquet`` and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def _make_sales(rng: random.Random) -> list[tuple]:
    invalid_dates = [
        None,
        "",
        "31.02.2014",
        "1.1.2014",
        " 01.01.2014",
        "01.01.2014\n",
        "٠١.٠١.٢٠١٤",
    ]
    out_of_range_dates = [
        "29.02.2012",
        "01.01.0000",
        "05.10.1582",
        "31.12.9999",
        "01.11.2015",
    ]
    prices = [None, nan, inf, -inf, -5.0, 0.0, 99_999.5, 100_000.0]
    counts = [None, nan, inf, -inf, -3.0, 0.0, 0.5, 1199.0, 1200.0]
    rows = []
    for _ in range(900):
        month = rng.choice([month for month in range(34) if month != 20])
        date = f"{rng.randint(1, 28):02d}.{month % 12 + 1:02d}.{2013 + month // 12}"
        shop = rng.choices([23, 57, 0, 10, 11, 32, -7, 99], [9, 4, 1, 1, 2, 3, 1, 1])[0]
        item = rng.choices([1, 2, 3, 4, 2973, -1, HUGE_ID], [12, 4, 2, 1, 2, 1, 1])[0]
        base_row = (
            date,
            month,
            shop,
            item,
            rng.choice([10.0, 10.0, 10.0 * (item % 5)]),
            1.0,
        )
        edge_cases = (
            invalid_dates + out_of_range_dates,
            [-156, 34, 70],
            [shop],
            [item],
            prices,
            counts,
        )
        rows.append(
            tuple(
                rng.choice(options) if rng.random() < 0.1 else value
                for value, options in zip(base_row, edge_cases)
            )
        )
    imputation_source_rows = [
        ("02.05.2013", 4, 32, 2973, price, 1.0) for price in (1.0, 2.0, 400.0, 500.0)
    ]
    sale_and_return = [("03.03.2015", 26, 23, 5, 7.0, count) for count in (2.0, -2.0)]
    return rows + rows[:60] + imputation_source_rows + sale_and_return


def _make_retail_tables(rng: random.Random) -> dict[str, list[tuple]]:
    shops = {
        0: "!Юг ТЦ",
        57: "Юг ТЦ",
        11: "Старый Квельдим ТЦ",
        23: "Юг",
        32: None,
        5: "!!😀 x",
    }
    categories = [
        "A - B",
        "A",
        "A-B-C",
        "\xa0A\t-\u2003",
        "a – b",
        None,
        "Ａ - 😀",
        "😀",
    ]
    items = {1: 0, 2: 2, 3: None, 4: 77, 5: 3, 2973: 5, HUGE_ID: 1}
    pairs = [
        (shop, item)
        for shop in (23, 57, 0, 10, 32, 99, 404)
        for item in (*items, -1, 404)
    ]
    keys = pairs + [(23, 1)] * 30
    rng.shuffle(keys)
    return {
        "daily_sales": _make_sales(rng),
        "shops": [*shops.items(), *enumerate(EDGE_CASE_NAMES, 1000)],
        "item_categories": list(enumerate(categories)),
        "catalog_items": [(item, "thing", category) for item, category in items.items()]
        + [
            (item, name, 0)
            for item, name in enumerate([*EDGE_CASE_NAMES, "long " * 20_000], 1000)
        ],
        "scoring_keys": [(7 * i - 100, *pair) for i, pair in enumerate(keys)],
    }


def _make_translation_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_sentence() -> str:
        words = [
            "Zé'v",
            "ko",
            "KO",
            "pœl-ka",
            "k2b",
            "bál",
            "mi",
            "ta,",
            "a\xa0b",
            "😀",
        ]
        return " ".join(rng.choices(words, k=rng.randint(1, 6)))

    sources = ["", "ko", "Ko!", "ko ", "42", "😀", "Ａ", "mi ta " * 20]
    sources += [make_sentence() for _ in range(30)]
    lines = [
        None,
        "",
        "no tab",
        "\t",
        'a\tb\t"credit',
        "\ufeffko\tx",
        "new\nline\tre\rturn",
    ]
    lines += [f"{rng.choice(sources)}\t{make_sentence()}" for _ in range(250)] + [
        "ko\tko ko"
    ] * 120
    rng.shuffle(lines)
    corpus_lines = [
        (3 * i - 50, rng.choice("ab"), line) for i, line in enumerate(lines)
    ]

    inputs = [
        None,
        "",
        "ko",
        "ko",
        "KO?",
        "mi",
        " ".join(["mi ta"] * 20),
        "zev " * 90,
        "unheard of",
    ]
    outputs = [
        None,
        "",
        "ko",
        "ko ko",
        "ko ko\n",
        "ko ko ko mi ta ab\n",
        "zev plka bal 😀 mi\n",
    ]
    choices = ("xy", [*"aabbc", None], inputs, outputs)
    log_rows = [(i, START_TIME, *map(rng.choice, choices)) for i in range(150)]
    unscored_row = (HUGE_ID, START_TIME, "idle", "a", "unheard of", "ko")
    return {
        "corpus_lines": corpus_lines,
        "translation_log": [*log_rows, *log_rows[:20], unscored_row],
        "word_vectors": [
            (word, [rng.random()] * 16) for word in ("ko", "Mi", "zév", "42")
        ],
    }


def _make_documents(rng: random.Random) -> list[tuple]:
    texts = [
        None,
        "",
        " \n\xa0 ",
        "?! $5 -- it's THE men's",
        "cities boxes glasses dishes bus this its thats mice Ünïcodes\u2003tab\tbed\u0085next",
        *(
            " ".join(rng.choices(["the", "cat", "cats", "Cat.", "cut", "ß"], k=n))
            for n in (9, 450)
        ),
    ]
    ids = [-HUGE_ID, -3, 0, 1, 2, 5, HUGE_ID]
    return [
        (doc_id, text, rng.choice(["en", None]))
        for doc_id, text in zip(ids, texts, strict=True)
    ]


def _make_images(rng: random.Random, side: int, channels: int) -> list[tuple]:
    size = side * side * channels

    def make_row(
        pixels: list | None, label: int | None = 3, height: int | None = side
    ) -> tuple:
        return (
            rng.choice(["train", "train", "test"]),
            height,
            side,
            channels,
            pixels,
            label,
        )

    def make_pixels() -> list[int]:
        return list(rng.randbytes(size))

    labels = [None, -1, 10, *rng.choices([0, 2, 3, 8], k=24)]
    invalid_pixels = [
        None,
        [],
        make_pixels()[1:],
        *([*make_pixels()[1:], value] for value in (None, -1, 256)),
    ]
    rows = [make_row(make_pixels(), label) for label in labels] + [
        make_row(pixels) for pixels in invalid_pixels
    ]
    rows += [
        make_row([0] * size),
        make_row([255] * size),
        make_row(make_pixels(), 1, None),
        make_row(make_pixels(), 1, 7),
    ]
    rows += [rows[5], ("unsorted", *make_row(None)[1:])]
    return [(11 * i - 70, *row) for i, row in enumerate(rows)]


def _make_training_history(rng: random.Random) -> list[tuple]:
    rows = []
    for run, epochs in enumerate([1, 12, 40, 40, 150]):
        for epoch in rng.choices(range(epochs), k=12 * epochs):
            base_value = round(1 / (min(epoch, 25 * run) + 1) + rng.random() / 500, 4)
            value = (
                rng.choice([None, nan, inf, -inf])
                if rng.random() < 0.15
                else base_value
            )
            split = rng.choice(["train", "valid", "valid", "Valid"])
            metric = rng.choice(["loss", "loss", "rmse", "acc"])
            rows.append(
                (
                    f"run{run}",
                    epoch,
                    split,
                    metric,
                    value,
                    START_TIME + timedelta(0, len(rows)),
                )
            )
    for epoch, loss in enumerate([nan] * 12 + [1.0, 1.0]):
        rows.append(("late", epoch, "valid", "loss", loss, START_TIME))
    rows += [
        ("blank", 0, "valid", "loss", None, START_TIME),
        ("alone", 0, "train", "loss", 1.0, START_TIME),
    ]
    return rows + rows[:100]


def make_tables() -> dict[str, list[tuple]]:
    """Generate rows for every input table except ``network_layers``."""
    rng = random.Random(7)
    return {
        **_make_retail_tables(rng),
        **_make_translation_tables(rng),
        "documents": _make_documents(rng),
        "colour_images": _make_images(rng, 32, 3),
        "grey_images": _make_images(rng, 28, 1),
        "training_history": _make_training_history(rng),
    }
