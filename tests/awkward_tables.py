"""Small synthetic test tables covering edge cases and malformed input.

The data is skewed: one barcode, category, file and duplicated edit each account for many rows.
"""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from larder.schema import NUTRIENT_COLUMNS, NUTRIENTS, PRODUCT_COLUMNS
from tests.support import FEED_START, make_arrow_table

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "   ",
        "\t",
        "\xa0",
        " padded ",
        "null",
        "NULL",
        "\\N",
        "NaN",
        "#hash",
        "007",
    ),
    *(
        '"',
        '""',
        'say "hi"',
        '9" round',
        '"open',
        "a,b",
        "a\\b\\",
        '\\"',
        "it's",
        "50%_x",
    ),
    *("line\nfeed", "\n", "return\r", "both\r\nends", "tab\tbed", "para\u2028graph"),
    *("caf\xe9", "cafe\u0301", "CAF\xc9", "\u98df\u54c1", "\U0001d49cisle \U0001f36a"),
]
CATEGORIES = [
    *(
        "",
        " ",
        "!!!",
        "007",
        "7",
        "Unknown",
        "a=b/c%20",
        "__HIVE_DEFAULT_PARTITION__",
        "null",
    ),
    *("\xe9" * 150, "\u98df" * 120, "\u98df" * 99 + "\u54c1"),
    *("Spreads ", "spreads", "_hidden", None),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "-Infinity",
        "inf",
        "12,5",
        "3 g",
        "1d",
        "0x10",
        "1_0",
    ),
    *(
        " 4 ",
        "\t4",
        "+5",
        "5.",
        ".5",
        ".",
        "1e-05",
        "1E2",
        "1e999",
        "-0",
        "-1",
        "100",
        "100.5",
    ),
    *("1000", "1000.5", "48000", "2147483648", "9223372036854775808", "\u0663"),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "unknown",
        "2023-02-29T00:00:00Z",
        "2024-02-29T23:59:59Z",
        "2023-01-01T24:00:00Z",
    ),
    *(
        "2023-01-01T00:00:60Z",
        "2023-01-01",
        " 2023-01-01T00:00:00Z",
        "2023-01-01T00:00:00Z\n",
    ),
    *("0001-01-01T00:00:00Z", "1582-10-10T00:00:00Z", "9999-12-31T23:59:59Z"),
]
EDGE_CASE_JSON = [
    *(
        None,
        "",
        " ",
        "{}",
        "null",
        "17",
        "[1]",
        '[{"sodium":1}]',
        "{bad",
        '{"sodium":1',
    ),
    *(
        '{"sodium":1} x',
        '{"sodium":"1.5","fat":2}',
        '{"sodium":1,"sodium":2}',
        '{"Sodium":1}',
    ),
    *(
        '{"sodium":1,"sodium":"x"}',
        '{"a":{"sodium":1},"fat":[1],"sugars":true}',
        '{"sodium":-1}',
    ),
]
EDGE_CASE_CODES = [
    *(None, "", " ", "0", "000", " 0"),
    *("2", "00002", "002", "2 ", "abc", "1" * 24, "96385074"),
]
TAGS = ["a", "b", "c", "d", "e", "f", "g", "A", "", "not-in-tree"]


def write(folder, empty=False):
    """Write the five tables into ``folder`` and return its path."""
    rng = random.Random(7)
    files, lines = _make_files_and_lines(rng)
    records_by_table = {
        "product_dump": _dump(rng),
        "product_edits": _make_edits(rng),
        "dump_files": files,
        "dump_lines": lines,
        "category_tree": _make_category_tree(),
    }
    for name, records in records_by_table.items():
        rng.shuffle(records)
        pq.write_table(
            make_arrow_table(name, [] if empty else records), folder / f"{name}.parquet"
        )
    return str(folder)


def _make_record(rng):
    def maybe_replace(value, replacements, probability=0.2):
        return rng.choice(replacements) if rng.random() < probability else value

    def random_csv(values):
        return rng.choice([",", ", ", " ,,"]).join(
            rng.choices(values, k=rng.randint(1, 4))
        )

    amounts = [round(rng.lognormvariate(1.5, 1), rng.randint(0, 1)) for _ in NUTRIENTS]
    name = "".join(rng.choices("abAB \xe9\U0001f36a", k=rng.randint(1, 6)))
    category = rng.choice(["Spreads", "Spreads", "Snacks, Crisps", "Drinks"])
    return {
        "code": maybe_replace(
            maybe_replace(str(rng.randrange(1200)), EDGE_CASE_CODES),
            ["4006381333931"],
            0.3,
        ),
        "product_name": maybe_replace(name, EDGE_CASE_TEXTS),
        "categories": maybe_replace(category, CATEGORIES),
        "categories_tags": maybe_replace(random_csv(TAGS), EDGE_CASE_TEXTS),
        "brands": maybe_replace(
            rng.choice(["Acme", "Acme", "acme", "Bolt", "Acme,Bolt"]), EDGE_CASE_TEXTS
        ),
        "packaging": maybe_replace(
            random_csv(["Tin", "tin", "Jar", "\xc9tui", "", "a b"]), EDGE_CASE_TEXTS
        ),
        "countries": maybe_replace(
            random_csv(["Here", "HERE", "There", "\xcele", " "]), EDGE_CASE_TEXTS
        ),
        "states": maybe_replace(
            "ok", [None, "", "en:discontinued,ok", "DISCONTINUED", "a\ndiscontinued"]
        ),
        "nutriscore_score": maybe_replace(
            str(round(amounts[1] / 2) + rng.randint(-3, 3)), EDGE_CASE_NUMBERS
        ),
        "nutriscore_grade": maybe_replace(
            rng.choice("abcde"), [None, "", "A", "E", "a ", "ab", "n/a"]
        ),
        **{
            name: maybe_replace(str(n), EDGE_CASE_NUMBERS, 0.1)
            for name, n in zip(NUTRIENT_COLUMNS, amounts)
        },
        "nutriments": maybe_replace(
            json.dumps(dict(zip(NUTRIENTS, amounts))), EDGE_CASE_JSON
        ),
        "created_datetime": maybe_replace(
            f"{rng.choice([2020, 2021, 2023])}-12-31T23:30:00Z", EDGE_CASE_TIMESTAMPS
        ),
    }


def _dump(rng):
    records = [_make_record(rng) for _ in range(1200)]
    records += [*rng.choices(records, k=80), {}, {}]
    row_ids = [*range(-5, 600), *rng.sample(range(2**31, 2**62), len(records) - 605)]
    return [record | {"row_id": row_id} for record, row_id in zip(records, row_ids)]


def _make_edits(rng):
    edits = []
    for edit_id in rng.sample(range(-10, 2**40), 500):
        record = _make_record(rng)
        if rng.random() < 0.4:
            record |= {"product_name": "Jam", "categories": "Spreads", "brands": None}
        edited_at = FEED_START + timedelta(hours=rng.randrange(0, 1500, 11))
        delay = timedelta(
            hours=rng.choice([-3, 0, 48, 500]), microseconds=rng.randint(0, 1)
        )
        timestamps = {"edited_at": edited_at, "received_at": edited_at + delay}
        edits.append(
            record | timestamps | {"edit_id": edit_id, "is_delete": rng.random() < 0.15}
        )
    return edits + rng.choices(edits, k=40) + [edits[1]] * 200


def _make_files_and_lines(rng):
    headers = [
        list(PRODUCT_COLUMNS),
        list(reversed(PRODUCT_COLUMNS)),
        [
            "code",
            "\xa0product name\u3000",
            "categories ",
            "fat.100g",
            "Brands",
            "",
            "extra",
        ],
        ["product_name", "categories", "pack size", "pack.size"],
        ["product_name", "categories", "", " "],
        ["code"],
        [""],
        None,
        ["code", "product_name"],
    ]
    files = [
        {
            "file_id": n,
            "file_name": f"{n}.tsv",
            "header_line": names and "\t".join(names),
        }
        for n, names in enumerate(headers)
    ]
    files.append(
        {"file_id": 50, "file_name": "typed.tsv", "header_line": "i\tb\td\tt\ts\tnone"}
    )
    raw_lines = [
        (50, " 007 \t1\tNaN\t2024-02-29T23:59:59Z\t1\t"),
        (50, "-2147483648\t2147483648\t9223372036854775808\t\t2024-02-29T23:59:59Z"),
    ]
    for file_id in rng.choices([0, 0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 99], k=400):
        record = _make_record(rng)
        names = (headers[file_id] if file_id < len(headers) else None) or ["code"]
        cells = [
            record.get(name, rng.choice(["x", "y", "1.5"])) or "" for name in names
        ]
        cells = rng.choice(
            [cells] * 5 + [cells[:2], [*cells, "surplus"], [], [""] * len(cells)]
        )
        raw_lines.append((file_id, "\t".join(cells)))
    lines = [
        {"line_id": n * 2**30, "file_id": file_id, "line_text": text}
        for n, (file_id, text) in enumerate(raw_lines + raw_lines[:20])
    ]
    return files, lines


def _make_category_tree():
    edges = [
        "ab",
        "ab",
        "bc",
        "cd",
        "db",
        "ae",
        "ed",
        "ff",
        "gh",
        "hi",
        "ij",
        "jk",
        "kl",
    ]
    rows = [{"tag": tag, "parent_tag": parent} for tag, parent in edges]
    return [
        *rows,
        {"tag": "c"},
        {"tag": "", "parent_tag": "a"},
        {"tag": "g", "parent_tag": ""},
    ]
