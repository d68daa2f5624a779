"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ta", "ko", "mi", "ra", "nu", "shi", "ka", "to"],
    "bb": ["sch", "ein", "ung", "ber", "keit", "ü", "ß", "ver"],
    "cc": ["про", "ст", "ни", "ова", "ж", "ель", "ко", "ый"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  three  spaced   words ",
    "line\r\nline\r\n\nline\n\n\nlast\n",
    "It's <|endoftext|> they'LL say <s></s> <unk><|startoftext|>, <|ENDOFTEXT|>.",
    "e\u0301 İ. \u00a0 \u2003 \u3000 x ▁ y▁▁ z \x00 \x1c \x85 \ufeff ΣΑΣ",
    "中文没有空格，也要分词。" * 30 + " 👩\u200d👩\u200d👧 ﬁ",
    "12345 67.89 ### *** | <> $5 100% & co",
    "a" * 3000,
    " " * 700 + "far",
]


def words(count, seed, language="aa"):
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def prose(count, seed, language="aa"):
    return " ".join(words(count, seed, language))


def documents(spark, rows):
    """Create a documents DataFrame from texts or `(doc_id, text[, lang[, source]])` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    return spark.createDataFrame(spark.sparkContext.parallelize(padded_rows, 3), SCHEMA)


def edge_case_rows():
    """Return `(doc_id, text)` edge cases, including a long text, duplicates and null IDs."""
    duplicate_row = (-7, prose(60, "repeated"))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, "\n".join(prose(200, line) for line in range(150))),
        duplicate_row,
        duplicate_row,
        (101, prose(70, "first")),
        (101, prose(70, "second")),
        (None, prose(80, "unnumbered")),
        (None, None),
    ]
