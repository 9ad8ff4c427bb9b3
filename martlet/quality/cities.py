"""Find the canonical spelling of free-text city names so that reports can group by city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.text import normalize_text
from martlet.operators.frames import union_all
from martlet.operators.skew import as_lookup
from martlet.sources.scratch import materialize

MAX_TYPOS = 2
MIN_LETTERS_PER_TYPO = 3


def city_spellings(
    customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Map spelling variants to the most frequent city name in their zip code prefix.

    `variation` is 'styling' if only case, accents, spaces or punctuation differ, otherwise 'typo'.
    Names beyond the edit distance threshold are treated as different cities and excluded.
    """
    sources = {"customer": customers, "seller": sellers, "geolocation": geolocation}
    addresses = union_all(
        df.select(f"{source}_zip_code_prefix", f"{source}_city").toDF(
            "zip_code_prefix", "city"
        )
        for source, df in sources.items()
    )
    counts = materialize(
        addresses.dropna()
        .groupBy("zip_code_prefix", "city")
        .agg(F.count("*").alias("row_count"))
    )
    most_common = F.min_by("city", F.struct(-F.col("row_count"), "city")).alias(
        "usual_city"
    )
    canonical_cities = as_lookup(counts.groupBy("zip_code_prefix").agg(most_common))

    edit_distance = F.col("typos")
    return (
        counts.join(canonical_cities, "zip_code_prefix")
        .filter(F.col("city") != F.col("usual_city"))
        .withColumn(
            "typos",
            F.levenshtein(
                normalize_text("city"), normalize_text("usual_city"), MAX_TYPOS
            ),
        )
        .filter(edit_distance.between(0, F.length("usual_city") / MIN_LETTERS_PER_TYPO))
        .withColumn(
            "variation", F.when(edit_distance == 0, "styling").otherwise("typo")
        )
        .select("zip_code_prefix", "city", "usual_city", "variation", "row_count")
    )
