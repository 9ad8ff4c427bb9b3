import pytest
from pyspark.sql import functions as F

from martlet.marts.catalog import prunable_marts
from martlet.plans.build import build_marts
from martlet.quality import (
    audits,
    categories,
    checks,
    cities,
    reconciliation,
    violations,
)
from martlet.quality.quarantine import ValidationSpec, classify_rows
from martlet.quality.queries import mart_reconciliation
from martlet.quality.rules import (
    RULES,
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    load_rules,
)
from tests.support.compare import collect_by_key, rows_of
from tests.support.tables import make_input_df

CHILD_RULES = (
    NotNull("child", "id"),
    Unique("child", "id"),
    Relationship("child", "id", parent="parent"),
    AcceptedValues("child", "id", ("a", "")),
)


@pytest.fixture
def read(spark):
    tables = {
        "child": spark.sql(
            "SELECT explode(array('a', 'a', 'A', 'A', 'A', '', NULL, NULL)) AS id"
        ),
        "parent": spark.sql("SELECT explode(array('a', 'a', 'b', NULL)) AS id"),
    }
    return tables.get


def test_clean_data_passes_all_declared_checks(small, warehouse):
    outcome = checks.run_checks(prunable_marts(small), warehouse)
    assert not outcome.failed
    assert len(outcome.results) == len(set(RULES)) == 42
    assert rows_of(warehouse.read(checks.CHECK_RESULTS)) == sorted(outcome.results)


def test_failure_counts_by_check_type(read, warehouse):
    outcome = checks.run_checks(read, warehouse, CHILD_RULES)
    assert outcome.failed
    assert {result.check_name: result.failures for result in outcome.results} == {
        "not_null": 2,
        "unique": 2,
        "relationships": 4,
        "accepted_values": 1,
    }


def test_violations_match_reported_failure_counts(read):
    assert (
        rows_of(violations.check_not_null(read, CHILD_RULES), "column_name")
        == [("id",)] * 2
    )
    duplicates = violations.check_unique(read, CHILD_RULES)
    assert collect_by_key(duplicates, "value", "row_count") == {"A": 3, "a": 2}
    orphans = violations.check_relationships(read, CHILD_RULES)
    assert rows_of(orphans, "missing_value") == [("",), ("A",), ("A",), ("A",)]
    invalid_values = violations.check_accepted_values(read, CHILD_RULES)
    assert collect_by_key(invalid_values, "value", "row_count") == {"A": 3}


def test_report_is_empty_without_rules(spark, read):
    assert checks.quality_report(spark, read, []).isEmpty()


@pytest.mark.parametrize(
    "listing",
    [
        violations.check_not_null,
        violations.check_unique,
        violations.check_relationships,
        violations.check_accepted_values,
        violations.missing_references,
    ],
)
def test_violations_are_empty_and_preserve_schema_without_rules(read, listing):
    empty_df, violations_df = (listing(read, rules) for rules in ([], CHILD_RULES))
    assert empty_df.isEmpty() and empty_df.dtypes == violations_df.dtypes


def test_foreign_key_can_reference_differently_named_parent_column(
    read, warehouse, tmp_path
):
    rules_toml = '[child.id]\nrelationships = { to = "codes", field = "code" }'
    (tmp_path / "rules.toml").write_text(rules_toml)
    rules = load_rules(f"{tmp_path}/rules.toml")
    read_table = {"child": read("child"), "codes": read("parent").toDF("code")}.get
    [result] = checks.run_checks(read_table, warehouse, rules).results
    assert result.failures == 4
    assert violations.check_relationships(read_table, rules).count() == 4
    missing = violations.missing_references(read_table, rules)
    assert collect_by_key(missing, "missing_value", "row_count") == {"": 1, "A": 3}


def test_category_suggestions_match_by_spelling_then_fall_back_to_sellers(spark):
    lookup = make_input_df(
        spark,
        "category_map",
        ("crème solaire", "Sun Care", "Wellbeing"),
        ("garden tools", "Garden Tools", "Workshop"),
    )
    raw_categories = [
        "garden tools",
        "CREME_SOLAIRE",
        "gardn tools",
        "sun care",
        "陶器",
        "odd  bits",
    ]
    products = make_input_df(
        spark, "raw_products", *((f"p{n}", c) for n, c in enumerate(raw_categories))
    )
    items = make_input_df(
        spark, "raw_order_items", ("o1", 1, "p0", "s1"), ("o2", 1, "p4", "s1")
    )

    suggestions = categories.suggest_category_mapping(products, lookup, items)
    assert collect_by_key(suggestions, *suggestions.columns[:4]) == {
        "CREME_SOLAIRE": ("Sun Care", "Wellbeing", "spelling"),
        "gardn tools": ("Garden Tools", "Workshop", "spelling"),
        "sun care": ("Sun Care", "Wellbeing", "spelling"),
        "陶器": ("陶器", "Workshop", "sellers"),
        "odd  bits": ("Odd Bits", "Unknown", "none"),
    }
    assert rows_of(suggestions.filter("NOT reliable"), categories.RAW) == [
        ("odd  bits",)
    ]


def test_word_match_is_reliable_but_ambiguous_seller_match_is_not(spark):
    rows = [("garden tools", "Garden Tools", "Workshop"), ("soap", "Soap", "Wellbeing")]
    raw_categories = ["garden tools", "soap", "garden hoses and reels", "drones"]
    products = make_input_df(
        spark, "raw_products", *((f"p{n}", c) for n, c in enumerate(raw_categories))
    )
    items = make_input_df(
        spark, "raw_order_items", *(("o", n, f"p{n}", "s") for n in range(4))
    )

    lookup = make_input_df(spark, "category_map", *rows)
    suggestions = categories.suggest_category_mapping(products, lookup, items)
    assert collect_by_key(suggestions, *suggestions.columns[:6]) == {
        "garden hoses and reels": (
            "Garden Hoses And Reels",
            "Workshop",
            "words",
            0.5,
            True,
        ),
        "drones": ("Drones", "Wellbeing", "sellers", 0.25, False),
    }


def test_all_holdout_categories_get_suggestions_with_few_errors_marked_reliable(sample):
    expected = collect_by_key(sample.category_map, categories.RAW, "category_group")
    suggested = {}
    for parity in (0, 1):
        partial_lookup = sample.category_map.filter(
            f"pmod(xxhash64({categories.RAW}), 2) = {parity}"
        )
        suggestions = categories.suggest_category_mapping(
            sample.products, partial_lookup, sample.items
        )
        suggested |= collect_by_key(
            suggestions, categories.RAW, "category_group", "reliable"
        )

    holdout = expected.keys() & suggested.keys()
    misclassified = [
        suggested[name] for name in holdout if suggested[name][0] != expected[name]
    ]
    assert len(holdout) > 20 and "Unknown" not in {group for group, _ in misclassified}
    assert sum(reliable for _, reliable in misclassified) < 0.1 * len(holdout)


def test_new_categories_map_to_dominant_seller_group(spark):
    # Each seller has 40% of its mapped products in its dominant group, plus one unmapped product.
    groups = ["Culture", "Gadgets", "Living", "Pantry"]
    new_categories = dict(zip(["111", "222", "333", "444"], groups, strict=True))
    listings = [
        (seller, raw)
        for new, seller in new_categories.items()
        for raw in [seller, *groups, new]
    ]
    products = make_input_df(
        spark, "raw_products", *((f"p{n}", raw) for n, (_, raw) in enumerate(listings))
    )
    lines = [("o", n, f"p{n}", seller) for n, (seller, _) in enumerate(listings)]
    items = make_input_df(spark, "raw_order_items", *lines)
    lookup = make_input_df(spark, "category_map", *((group,) * 3 for group in groups))
    suggestions = categories.suggest_category_mapping(products, lookup, items)
    assert (
        collect_by_key(suggestions, categories.RAW, "category_group") == new_categories
    )


def test_spelling_variants_in_sample_map_to_canonical_labels(sample):
    tables = (sample.products, sample.category_map, sample.items)
    columns = ("product_category_raw", "category_clean", "category_group")
    lookup = collect_by_key(sample.category_map, *columns)
    suggested = collect_by_key(categories.suggest_category_mapping(*tables), *columns)
    unmapped = collect_by_key(
        categories.unmapped_categories(*tables), columns[0], "suggested_key"
    )

    assert suggested.keys() == unmapped.keys()
    variants = {category: lookup[key] for category, key in unmapped.items() if key}
    assert variants and variants.items() <= suggested.items()


def test_city_variants_are_matched_within_their_zip_prefix(spark, empty):
    # The misspellings are synthetic test data.
    names = ["São Bento"] * 2 + [
        "SAO  BENTO ",
        "sa\u0303o bento",
        "São Bneto",
        "Vila Nova",
        None,
    ]
    addresses = [("c", "u", "01000", name) for name in names] + [
        ("c", "u", "02000", "Sao Bento")
    ]
    customers = make_input_df(spark, "raw_customers", *addresses)
    variants = cities.city_spellings(customers, empty.sellers, empty.geolocation)
    assert collect_by_key(variants, "city", "usual_city", "variation") == {
        "SAO  BENTO ": ("São Bento", "styling"),
        "sa\u0303o bento": ("São Bento", "styling"),
        "São Bneto": ("São Bento", "typo"),
    }


def test_price_outliers_require_minimum_sample_size(spark):
    prices = {"common": [10, 10, 10, 10, 20, 5, 100, 1, None], "rare": [10, 10, 100]}
    lines = [
        ("o", 1, product, "s", None, price)
        for product in prices
        for price in prices[product]
    ]
    outliers = audits.price_outliers(make_input_df(spark, "raw_order_items", *lines))
    assert rows_of(outliers, "product_id", "price_ratio") == [
        ("common", 0.1),
        ("common", 10),
    ]


def test_reconciliation_detects_out_of_sync_mart(small):
    read_mart = prunable_marts(small)

    def read(name):
        return (
            read_mart(name).filter("order_id != 'o2'")
            if name == "fct_payments"
            else read_mart(name)
        )

    unbalanced = reconciliation.reconcile_marts(read).filter("NOT balanced")
    assert collect_by_key(
        unbalanced, "column_name", "detail_total", "summary_total"
    ) == {
        "payment_count": (4, 5),
        "payment_total": (57, 101),
    }


def test_reconciliation_detects_modified_lifetime_totals(spark, small, warehouse):
    build_marts(small, warehouse)
    customers = warehouse.read("dim_customers_unique")
    total_cols = {
        name
        for name in customers.columns
        if "lifetime_" in name or name.endswith("_orders")
    }
    warehouse.store(
        "dim_customers_unique",
        customers.withColumns({n: F.col(n) * 2 for n in total_cols}),
    )
    result = mart_reconciliation(spark, small.folder, warehouse.root)
    balanced = collect_by_key(result, "column_name", "balanced")
    assert {name for name in balanced if not balanced[name]} == total_cols and len(
        total_cols
    ) == 7


def test_classifies_every_occurrence_of_heavily_duplicated_row(spark):
    classified = classify_rows(
        spark.range(250_003).selectExpr("least(id, 2) AS id"), ValidationSpec("id"), {}
    )
    assert collect_by_key(
        classified.groupBy("verdict").count(), "verdict", "count"
    ) == {
        "copies": 250_000,
        "kept": 3,
    }
