"""Small test corpora. All texts are synthetic."""

import string
from random import Random

from martlet.operators.frames import literal_rows

COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that"],
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r ",
    "word",
    "  two   words\n",
    "naïve café ▁ 陶器 🙂 no\u00a0break \u2003 İß",
    "nul\0byte \x1c\x1f \x85",
    "a " * 90,
    "x" * 5000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    key range size shard slot digest found changed spare spans kept token_ids n_tokens hub tile
    weight features classes word count content original payload record_id row_id task a.b
""".split()


def make_documents_df(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return literal_rows(
        spark, zip(ids, texts, strict=True), "doc_id long, text string"
    ).coalesce(2)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def random_words(rng, count):
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(count)]


def prose(seed, count=200, lang="en"):
    """Generate sentences of random words, a third of which are common words in `lang`."""
    rng = Random(f"{lang} {seed}")
    words = random_words(rng, count)
    for index in rng.sample(range(count), count // 3):
        words[index] = rng.choice(COMMON_WORDS[lang])
    sentences = (" ".join(words[start : start + 12]) for start in range(0, count, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(seed, count=200):
    """Generate low-quality text: all caps, a word list or symbol-heavy, depending on `seed`."""
    words = prose(f"junk {seed}", count).split()
    all_caps = " ".join(f"{word.upper()}!!" for word in words)
    pipe_delimited = " | ".join(word for word in words if len(word) > 4)
    return [all_caps, pipe_delimited, " ".join(f"{word}$#%" for word in words)][
        seed % 3
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_words(rng, 1)[0]
    return " ".join(words)


def collect_sorted_by_id(df, key="doc_id"):
    """Collect rows as dicts, sorted by `key` with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()


def column(df, name):
    return [row[name] for row in collect_sorted_by_id(df)]
