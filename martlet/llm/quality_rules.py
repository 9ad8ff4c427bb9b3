"""Filter low-quality text by its statistical distance from typical prose in its language.

Each text is described by two histograms: character classes, and frequencies of a language's most
common words. Each is compared with that language's reference by Jensen-Shannon distance. Only
built-in Spark functions are used. Evaluation needs no shuffle, except for one join when there are
very many language labels.
"""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.measures import share_of_total
from martlet.llm.columns import (
    WHITESPACE_PATTERN,
    constant,
    let,
    get_unused_column_name,
    text_or_empty,
)
from martlet.operators.ranking import POSITION, top_k_per_group
from martlet.sources.scratch import materialize

# Character classes. Any other character falls into a fifth class, symbols.
RUNNING_TEXT_CHARS = r"\s\p{Ll}\p{Lo}\p{Lm}\p{M}"
CAPITALS = r"\p{Lu}\p{Lt}"
DIGITS = r"\p{N}"
PUNCTUATION = r""".,;:'"()?¿。、，\p{Pd}\p{Pi}\p{Pf}"""
CLASS_COUNT = 5

MARKUP_SYMBOLS = "#*$%&|<>"
REPETITION_NGRAM_SIZE = 5

# Number of most common words stored per reference.
NUM_COMMON_WORDS = 20
NUM_STRATA = 16

# Maximum number of references shipped to every task as fallbacks for texts with any label.
MAX_FALLBACKS = 500

# Sentinel keys for each character class total, then the word total. No real word can match them.
TOTAL_COUNT_KEYS = [f" {index}" for index in range(CLASS_COUNT + 1)]

# Texts with higher shares of uppercase, symbols or repeated n-grams are excluded from references.
MAX_PROSE_UPPERCASE_SHARE = 0.3
MAX_PROSE_SYMBOL_SHARE = 0.03
MAX_PROSE_REPEAT_SHARE = 0.1

# To serve as a fallback for other labels, a reference must be fitted on at least this many words,
# and its common words must cover at least this share of them.
MIN_REFERENCE_WORDS = 2000
MIN_REFERENCE_SHARE = 0.1

REFERENCES_SCHEMA = (
    "array<struct<lang: string, class_shares: array<double>, words: array<string>,"
    " word_shares: array<double>, founded: boolean>>"
)


@dataclass(frozen=True)
class LanguageReference:
    """Character class and word distributions of prose in one language.

    The last entry of `word_shares` covers all words not listed in `words`.
    """

    lang: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]
    founded: bool


@dataclass(frozen=True)
class StoredReferences:
    """A reference set too large to inline in a query plan: `fallbacks` plus a table of `others`."""

    fallbacks: Sequence[LanguageReference]
    others: DataFrame

    def __iter__(self) -> Iterator[LanguageReference]:
        yield from self.fallbacks
        yield from (
            LanguageReference(*row.reference) for row in self.others.toLocalIterator()
        )


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text. Distances range from 0 to 1."""

    min_words: int = 10
    repeat_percent: int = 20
    class_distance: float = 0.25
    word_distance: float = 0.21
    # Texts with fewer words skip the corresponding distance check.
    class_guard_words: int = 20
    word_guard_words: int = 50
    # Short texts are noisier, so this value over the word count is added to each squared threshold.
    sampling_allowance: float = 5.0


DEFAULT_THRESHOLDS = QualityThresholds()


def fit_references(documents: DataFrame) -> Iterable[LanguageReference]:
    """Fit a reference for each `lang` from all its prose-like texts. Null is treated as ''.

    Texts are assigned to strata by MinHash, and each stratum's weight is capped at the median.
    Duplicates and near-duplicates share a stratum, so no number of them can dominate a reference.
    With more than `MAX_FALLBACKS` labels, the largest reliable (`founded`) references become the
    fallbacks, and the rest stay in a table with the same lifetime as any materialized result.
    """
    counts = materialize(_count_prose_tokens(documents))
    strata = materialize(_compute_stratum_weights(counts))
    class_counts = F.col("classes")
    class_shares = (
        F.sum(F.col("say") * class_counts[index] / _array_sum(class_counts, "long"))
        for index in range(CLASS_COUNT)
    )
    language_stats = strata.groupBy("lang").agg(
        F.sum("words").alias("words"), F.array(*class_shares).alias("class_shares")
    )
    common_words = _get_most_common_words(
        counts.join(strata.drop("classes"), ["lang", "stratum"])
    )
    coverage = _array_sum(F.col("common.share"), "double")
    reference = _named_struct(
        lang=F.col("lang"),
        class_shares=F.col("class_shares"),
        words=F.col("common.word"),
        word_shares=F.array_append(
            "common.share", F.greatest(1 - coverage, F.lit(0.0))
        ),
        founded=(F.col("words") >= MIN_REFERENCE_WORDS)
        & (coverage >= MIN_REFERENCE_SHARE),
    ).alias("reference")
    references_df = materialize(
        language_stats.join(common_words, "lang").select("lang", "words", reference)
    )
    ranked_df = references_df.orderBy(
        F.desc("reference.founded"), F.desc("words"), "lang"
    )
    top_references = [
        LanguageReference(*row.reference) for row in ranked_df.take(MAX_FALLBACKS + 1)
    ]
    if len(top_references) <= MAX_FALLBACKS:
        return top_references
    fallbacks = top_references[:MAX_FALLBACKS]
    remaining_df = references_df.filter(
        ~F.col("lang").isin([ref.lang for ref in fallbacks])
    )
    return StoredReferences(fallbacks, remaining_df.select("reference"))


def _compute_stratum_weights(counts: DataFrame) -> DataFrame:
    """Return each stratum's `words` and `classes` totals and its weight (`say`) in its language."""
    *class_counts, word_count = (
        F.sum(F.when(F.col("word") == key, F.col("count"))) for key in TOTAL_COUNT_KEYS
    )
    return (
        counts.filter(F.col("word").isin(TOTAL_COUNT_KEYS))
        .groupBy("lang", "stratum")
        .agg(word_count.alias("words"), F.array(*class_counts).alias("classes"))
        .withColumn(
            "say", F.least("words", F.median("words").over(Window.partitionBy("lang")))
        )
        .withColumn("say", share_of_total("say", "lang"))
    )


def _count_prose_tokens(documents: DataFrame) -> DataFrame:
    """Count each `word` and each of `TOTAL_COUNT_KEYS` in prose texts, by `lang` and `stratum`."""
    text, ngrams = F.col("text"), F.col("windows")
    texts = documents.select(
        _language(documents).alias("lang"), text_or_empty().alias("text")
    )
    texts = _with_materialized_columns(
        texts, words=_split_words(text), classes=_count_char_classes(text, _marks(text))
    )
    class_counts = [F.col("classes")[index] for index in range(CLASS_COUNT)]
    _, capitals, _, _, symbols = class_counts
    length = sum(class_counts)
    filtered_df = texts.filter(
        (capitals < MAX_PROSE_UPPERCASE_SHARE * length)
        & (symbols < MAX_PROSE_SYMBOL_SHARE * length)
    )
    filtered_df = _with_materialized_columns(
        filtered_df, windows=_ngram_hashes(F.col("words"))
    )
    prose_df = filtered_df.filter(
        _count_duplicates(ngrams) < MAX_PROSE_REPEAT_SHARE * F.size(ngrams)
    )

    entries = F.posexplode(F.concat(F.lit(TOTAL_COUNT_KEYS), "words")).alias(
        "place", "word"
    )
    # Pack a word's counts for all strata into one row so the word string is shuffled only once.
    stratum_counts = (
        F.sum(F.when(F.col("stratum") == n, F.col("count"))) for n in range(NUM_STRATA)
    )
    return (
        prose_df.withColumn("stratum", F.pmod(F.array_min(ngrams), NUM_STRATA))
        .withColumn("totals", F.array_append("classes", F.size("words")))
        .select("lang", "stratum", "totals", entries)
        .withColumn("count", F.coalesce(F.get("totals", "place"), F.lit(1)))
        .groupBy("lang", "word")
        .agg(F.array(*stratum_counts).alias("counts"))
        .select("lang", "word", F.posexplode("counts").alias("stratum", "count"))
        .filter(F.col("count").isNotNull())
    )


def _get_most_common_words(counts: DataFrame) -> DataFrame:
    """Return the `common` words and their shares for each `lang`, most frequent first."""
    share = F.round(F.sum(F.col("say") * F.col("count") / F.col("words")), 9).alias(
        "share"
    )
    shares = (
        counts.filter(~F.col("word").isin(TOTAL_COUNT_KEYS))
        .groupBy("lang", "word")
        .agg(share)
    )
    ranked_df = top_k_per_group(
        shares, ["lang"], NUM_COMMON_WORDS, F.desc("share"), "word"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct(POSITION, "word", "share")))
    return ranked_df.groupBy("lang").agg(sorted_words.alias("common"))


def evaluate_quality(
    documents: DataFrame,
    references: Iterable[LanguageReference],
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics and result. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text;
    - `base_failed`: too few words, or too many repeated words;
    - `nearest_lang`, `class_distance` and `word_distance`, from the best-matching reference: that
      of the row's `lang`, or a reliable fallback, so that a wrong label does not cause rejection;
    - `kept`: the base rules pass and neither distance exceeds its threshold.

    Null text is treated as empty and therefore fails. Without words or a reference, the distances
    are null and only the base rules apply. Rows are evaluated independently, regardless of id.
    `lang` may be null or absent, and other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    df, result = _apply_quality_rules(documents, references, thresholds)
    return df.select("doc_id", F.inline(F.array(result)))


def drop_low_quality(
    documents: DataFrame,
    references: Iterable[LanguageReference],
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    df, result = _apply_quality_rules(documents, references, thresholds)
    return df.filter(result["kept"]).drop(
        get_unused_column_name(documents, "reference")
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the distance between two probability arrays, from 0 (identical) to 1 (disjoint)."""

    def kl_term(own: Column, other: Column) -> Column:
        return F.when(own > 0, own * F.log2(2 * own / (own + other))).otherwise(0.0)

    terms = F.zip_with(first, second, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.greatest(_array_sum(terms, "double") / 2, F.lit(0.0)))


def _apply_quality_rules(
    documents: DataFrame,
    references: Iterable[LanguageReference],
    thresholds: QualityThresholds,
) -> tuple[DataFrame, Column]:
    """Return the documents, joined to any stored references, and the evaluation result column."""
    lang = _language(documents)
    if not isinstance(references, StoredReferences):
        return documents, _evaluate_quality(lang, list(references), thresholds)
    reference_col = get_unused_column_name(documents, "reference")
    joined_df = documents.join(
        references.others.toDF(reference_col),
        lang == F.col(reference_col)["lang"],
        "left",
    )
    return joined_df, _evaluate_quality(
        lang, references.fallbacks, thresholds, own=F.col(reference_col)
    )


def _language(documents: DataFrame) -> Column:
    label = F.col("lang") if "lang" in documents.columns else F.lit(None)
    return F.coalesce(label.cast("string"), F.lit(""))


def _with_materialized_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so Spark does not re-evaluate them in a later filter."""
    return df.select("*", F.inline(F.array(_named_struct(**columns))))


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _array_sum(numbers: Column, data_type: str) -> Column:
    return F.aggregate(
        numbers, F.lit(0).cast(data_type), lambda total, number: total + number
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def _marks(text: Column) -> Column:
    """Strip lowercase letters, whitespace and other `RUNNING_TEXT_CHARS`, leaving a short string."""
    # Explicitly listed letters are matched with a bit set, which is twice as fast.
    return F.regexp_replace(
        text, f"[{string.ascii_lowercase} ]+|[{RUNNING_TEXT_CHARS}]", ""
    )


def _count_characters(char_class: str, marks: Column) -> Column:
    return F.length(F.regexp_replace(marks, f"[^{char_class}]+", ""))


def _count_char_classes(text: Column, marks: Column) -> Column:
    """Return character counts for running text, capitals, digits, punctuation and symbols."""

    def count_classes(chars: Column) -> Column:
        char_classes = (CAPITALS, DIGITS, PUNCTUATION)
        symbol_count = F.length(
            F.regexp_replace(chars, f"[{''.join(char_classes)}]+", "")
        )
        running_text_count = F.length(text) - F.length(chars)
        return F.array(
            running_text_count,
            *(_count_characters(char_class, chars) for char_class in char_classes),
            symbol_count,
        )

    return let(marks, count_classes)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values whose `key` is not unique. Sorting the values must order them by key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, index - 1)),
                key(F.get(sorted_values, index + 1)),
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)


def _window(values: Column, start: Column) -> list[Column]:
    """Return an n-gram's elements by index, since `slice` would copy the whole array each time."""
    return [
        values[start],
        *(values[start + offset] for offset in range(1, REPETITION_NGRAM_SIZE)),
    ]


def _ngram_hashes(words: Column) -> Column:
    def hash_ngrams(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(word_hashes) - REPETITION_NGRAM_SIZE)
        return F.transform(
            starts, lambda start: F.xxhash64(*_window(word_hashes, start))
        )

    hashes = let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)
    return F.when(F.size(words) >= REPETITION_NGRAM_SIZE, hashes).otherwise(F.array())


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-grams are compared by hash first, and only those with matching hashes are compared as strings.
    """

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return _named_struct(
            words=F.concat_ws(" ", *_window(words, start)), start=start
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(starts, index - 1), F.lit(REPETITION_NGRAM_SIZE)
            )

        return _array_sum(F.transform(starts, count_new_words), "int")

    packed_ngrams = F.transform(
        _ngram_hashes(words),
        lambda ngram_hash, start: F.shiftleft(ngram_hash, 32) + start,
    )
    candidates = _find_duplicates_by_key(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)


def _word_counts(
    words: Column, vocabulary: Sequence[str], own: Column | None
) -> Column:
    """Return a word-to-count map, restricted to words in `vocabulary` or the `own` reference."""

    def is_in_vocabulary(word: Column) -> Column:
        is_shared = word.isin(vocabulary)
        return (
            is_shared
            if own is None
            else is_shared | F.array_contains(own["words"], word)
        )

    def count_words(common_words: Column) -> Column:
        def build_entry(word: Column) -> Column:
            return _named_struct(
                word=word,
                count=F.size(common_words) - F.size(F.array_remove(common_words, word)),
            )

        return F.map_from_entries(
            F.transform(F.array_distinct(common_words), build_entry)
        )

    return let(F.filter(words, is_in_vocabulary), count_words)


def _compare_to_reference(
    metrics: Column, reference: Column, thresholds: QualityThresholds
) -> Column:
    """Return a text's distances from a reference. `excess` > 1 means a threshold is exceeded."""
    n_words = metrics["n_words"]
    class_counts = metrics["classes"]

    def compute_word_shares(counts: Column) -> Column:
        all_counts = F.array_append(counts, n_words - _array_sum(counts, "int"))
        return F.transform(all_counts, lambda count: count / n_words)

    def normalize_distance(
        distance: Column, threshold: float, min_words: int
    ) -> Column:
        adjusted_threshold = F.sqrt(
            threshold**2 + thresholds.sampling_allowance / n_words
        )
        return F.when(n_words >= min_words, distance / adjusted_threshold).otherwise(
            0.0
        )

    def build_comparison(distances: Column) -> Column:
        class_distance = distances[0]
        word_distance = distances[1]
        max_ratio = F.greatest(
            normalize_distance(
                class_distance, thresholds.class_distance, thresholds.class_guard_words
            ),
            normalize_distance(
                word_distance, thresholds.word_distance, thresholds.word_guard_words
            ),
        )
        return _named_struct(
            excess=max_ratio,
            by_word=word_distance,
            by_class=class_distance,
            lang=reference["lang"],
        )

    counts = F.transform(
        reference["words"], lambda w: F.coalesce(metrics["common"][w], F.lit(0))
    )
    class_shares = F.transform(
        class_counts, lambda count: count / _array_sum(class_counts, "long")
    )
    distances = F.array(
        jensen_shannon_distance(class_shares, reference["class_shares"]),
        jensen_shannon_distance(
            let(counts, compute_word_shares), reference["word_shares"]
        ),
    )
    return let(distances, build_comparison)


def _evaluate_quality(
    lang: Column,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds,
    own: Column | None = None,
) -> Column:
    text = text_or_empty()
    vocabulary = sorted({word for reference in references for word in reference.words})
    reference_array = constant(
        [asdict(reference) for reference in references], REFERENCES_SCHEMA
    )
    eligible_refs = F.filter(
        reference_array, lambda ref: ref["founded"] | ref["lang"].eqNullSafe(lang)
    )
    if own is not None:
        eligible_refs = F.array_compact(F.array_append(eligible_refs, own))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )

    def compute_metrics(parts: Column) -> Column:
        words, marks = parts["words"], parts["marks"]
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        return _named_struct(
            n_words=F.size(words),
            word_chars=F.length(F.array_join(words, "")),
            n_symbols=_count_characters(MARKUP_SYMBOLS, marks),
            n_dup_lines=let(lines, _count_duplicates),
            n_repeat_words=_count_repeated_words(words),
            classes=_count_char_classes(text, marks),
            common=_word_counts(words, vocabulary, own),
        )

    def apply_thresholds(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        is_repetitive = metrics["n_repeat_words"] * 100.0 > n_words * float(
            thresholds.repeat_percent
        )
        base_failed = (n_words < thresholds.min_words) | is_repetitive
        comparisons = F.transform(
            eligible_refs, lambda ref: _compare_to_reference(metrics, ref, thresholds)
        )
        return let(
            F.when(n_words > 0, F.array_min(comparisons)),
            lambda nearest: _named_struct(
                **{name: metrics[name].cast("long") for name in count_fields},
                base_failed=base_failed,
                kept=~base_failed & F.coalesce(nearest["excess"] <= 1, F.lit(True)),
                nearest_lang=nearest["lang"],
                class_distance=nearest["by_class"],
                word_distance=nearest["by_word"],
            ),
        )

    return let(
        let(
            _named_struct(words=_split_words(text), marks=_marks(text)), compute_metrics
        ),
        apply_thresholds,
    )
