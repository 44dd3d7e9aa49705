"""Small test corpora. All text is synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t a \x0b b\x0c\r\n",
    "x",
    "naïve 漢字 🙂  end",
    "a\x00b",
]

# Output and intermediate column names used by the operators, plus one that needs quoting.
CLASHING_NAMES = """
    id row node bucket target label vector start window score rejected token_ids kept_text n_removed
    pii_spans leaks contaminated component_id _0 _chunk _fields _row _copy _leaks a.b
""".split()


def with_clashing_columns(df):
    extra_columns = [
        F.create_map(F.lit("mine"), F.lit(name)).alias(name) for name in CLASHING_NAMES
    ]
    return df.select(*extra_columns, "*")


def documents(spark, rows):
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def random_text(rng, num_words, letters="abcdefghé"):
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(num_words)
    )


def corpus_with_repeats(seed, size=60):
    """Generate ``(doc_id, text)`` rows with shared passages and exact duplicates.

    Also includes periodic, long and edge-case texts, and null and duplicate IDs.
    """
    rng = random.Random(seed)
    passages = [
        random_text(rng, num_words) for num_words in (6, 12, 13, 14, 30, 45, 90)
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            rng.choice([random_text(rng, rng.randint(0, 25)), rng.choice(passages)])
            for _ in range(rng.randint(1, 5))
        )
        for _ in range(size)
    ]
    long_text = random_text(rng, 20_000)
    texts += [
        *texts[:5],
        *EDGE_CASE_TEXTS,
        "la " * 900,
        "z" * 201,
        "y" * 200,
        long_text,
    ]
    texts.append(long_text[32_500:33_100])
    rng.shuffle(texts)
    rows = [(i - 5, text) for i, text in enumerate(texts)]
    duplicate_row = (900, random_text(rng, 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (900, passages[-1]),
        (None, passages[-1]),
        (None, None),
    ]


def mask_to_spans(mask):
    """Return the (start, end) span of each maximal run of true values."""
    padded = [False, *mask, False]
    boundaries = [i for i in range(len(mask) + 1) if padded[i] != padded[i + 1]]
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))
