"""Find categories missing from the manually maintained lookup, and suggest mappings for them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.commerce import UNKNOWN, category_key, default_label
from martlet.functions.measures import money_total, ratio, share_of_total, zero_fill
from martlet.functions.text import long_words, trigrams
from martlet.marts.dimensions import dim_products
from martlet.marts.facts import with_item_total
from martlet.operators.ranking import top_k_per_group
from martlet.operators.skew import as_lookup
from martlet.sources.scratch import materialize_small

RAW = "product_category_raw"
MIN_SPELLING_SIMILARITY = 0.45
MIN_VOTE_SHARE = 0.5
LABELS = ("category_clean", "category_group")


def unmapped_products(products: DataFrame, category_map: DataFrame) -> DataFrame:
    """Return products whose raw category is not in the lookup. Blank categories appear as ''."""
    keys = category_map.select(category_key(RAW).alias(RAW))
    categories = products.select(
        "product_id", category_key("product_category").alias(RAW)
    )
    return categories.join(keys, RAW, "left_anti")


def unmapped_categories(
    products: DataFrame, category_map: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each unmapped raw category with its sales, which are reported under 'Unknown'.

    `suggested_key` is an existing key that differs only in case or leading and trailing spaces.
    """
    sales = (
        with_item_total(items)
        .groupBy("product_id")
        .agg(F.count("*").alias("lines"), F.sum("item_total").alias("revenue"))
    )
    normalized_key = F.lower(F.trim(RAW))
    suggested_keys = category_map.groupBy(normalized_key.alias("loose")).agg(
        F.min(RAW).alias("suggested_key")
    )
    return (
        unmapped_products(products, category_map)
        .join(sales, "product_id", "left")
        .groupBy(RAW)
        .agg(
            F.count("*").alias("products"),
            zero_fill(F.sum("lines")).alias("lines"),
            money_total("revenue").alias("revenue"),
        )
        .join(suggested_keys, normalized_key == suggested_keys.loose, "left")
        .drop("loose")
    )


def suggest_category_mapping(
    products: DataFrame,
    category_map: DataFrame,
    items: DataFrame,
    min_similarity: float = MIN_SPELLING_SIMILARITY,
) -> DataFrame:
    """Suggest a lookup row for each unmapped raw category, with its `evidence` and `confidence`.

    The first evidence type to meet its confidence threshold is used and marked `reliable`:

    - 'spelling': the category fuzzy-matches a key or display name and takes that row's labels.
    - 'words': the words it shares with keys and display names indicate one group.
    - 'sellers': its sellers' other products are mostly in one group. This is language-independent.

    Otherwise, the highest-confidence group is returned as a candidate for review. The group stays
    'Unknown' only when the evidence is 'none'. Without a reliable spelling match, the display name
    is the cleaned, title-cased raw category. Use `revenue` to prioritize suggestions for review.
    """
    unmapped_df = materialize_small(unmapped_categories(products, category_map, items))
    categories = unmapped_df.select(RAW)
    spellings = _known_spellings(category_map)
    matches_by_evidence = {
        "spelling": (_closest_labels(categories, spellings), min_similarity),
        "words": (_infer_groups_from_words(categories, spellings), MIN_VOTE_SHARE),
        "sellers": (
            _infer_groups_from_sellers(products, category_map, items),
            MIN_VOTE_SHARE,
        ),
    }
    candidates = categories.withColumns(
        {"evidence": F.lit("none"), "confidence": F.lit(0.0)}
    )
    for priority, (evidence, (matches, threshold)) in enumerate(
        matches_by_evidence.items()
    ):
        rank = F.when(F.col("confidence") >= threshold, priority)
        matches = matches.withColumns({"evidence": F.lit(evidence), "rank": rank})
        candidates = candidates.unionByName(matches, allowMissingColumns=True)

    sort_order = (F.asc_nulls_last("rank"), F.desc("confidence"), *LABELS)
    fallback_name = F.nullif(
        F.initcap(F.trim(F.regexp_replace(RAW, r"[\s_]+", " "))), F.lit("")
    )
    is_reliable = F.col("rank").isNotNull()
    display_name = F.coalesce(
        F.when(is_reliable, F.col("category_clean")), fallback_name
    )
    return unmapped_df.join(
        top_k_per_group(candidates, [RAW], 1, *sort_order), RAW
    ).select(
        RAW,
        default_label(display_name).alias("category_clean"),
        default_label("category_group").alias("category_group"),
        "evidence",
        "confidence",
        is_reliable.alias("reliable"),
        "products",
        "revenue",
    )


def _known_spellings(category_map: DataFrame) -> DataFrame:
    """Return each lookup key and display name as a `spelling`, with its labels."""
    spelling = F.explode(F.array(RAW, "category_clean")).alias("spelling")
    return category_map.dropna(subset=LABELS).select(*LABELS, spelling).distinct()


def _closest_labels(categories: DataFrame, spellings: DataFrame) -> DataFrame:
    """Fuzzy-match categories to labels, using trigram Jaccard similarity as the confidence."""
    overlap = F.count("*")
    return (
        _explode_trigrams(categories, RAW, "own_size")
        .join(_explode_trigrams(spellings, "spelling", "known_size"), "trigram")
        .groupBy(RAW, "spelling", *LABELS)
        .agg(
            ratio(overlap, F.max("own_size") + F.max("known_size") - overlap).alias(
                "confidence"
            )
        )
    )


def _explode_trigrams(df: DataFrame, text_col: str, size_col: str) -> DataFrame:
    """Explode `text_col` into one row per distinct trigram, with the trigram count in `size_col`."""
    sized_df = df.withColumn(size_col, F.size(trigrams(text_col)))
    return sized_df.withColumn("trigram", F.explode(trigrams(text_col)))


def _infer_groups_from_words(categories: DataFrame, spellings: DataFrame) -> DataFrame:
    return _tally_group_votes(
        voters=categories.withColumn("voter", F.explode(long_words(RAW))),
        ties=spellings.withColumn("voter", F.explode(long_words("spelling"))),
    )


def _infer_groups_from_sellers(
    products: DataFrame, category_map: DataFrame, items: DataFrame
) -> DataFrame:
    product_sellers = (
        items.select("product_id", F.col("seller_id").alias("voter"))
        .dropna()
        .distinct()
    )
    mapped_products = dim_products(products, category_map).filter(
        F.col("category_group") != UNKNOWN
    )
    return _tally_group_votes(
        voters=product_sellers.join(
            unmapped_products(products, category_map), "product_id"
        ),
        ties=product_sellers.join(mapped_products, "product_id"),
    )


def _tally_group_votes(voters: DataFrame, ties: DataFrame) -> DataFrame:
    """Score candidate groups for each category by a weighted vote of its `voters`.

    Each voter has one vote, split across groups in proportion to its rows in `ties`, so a large
    seller cannot dominate. Confidence is a group's vote share, smoothed by adding one to the
    denominator, so a small set of voters must be nearly unanimous.
    """
    vote_weights = ties.groupBy("voter", "category_group").agg(
        share_of_total(F.count("*"), "voter").alias("vote")
    )
    total_votes = F.sum(F.sum("vote")).over(Window.partitionBy(RAW))
    return (
        voters.select(RAW, "voter")
        .distinct()
        .join(as_lookup(vote_weights), "voter")
        .groupBy(RAW, "category_group")
        .agg(F.round(F.sum("vote") / (total_votes + 1), 9).alias("confidence"))
    )
