"""Search analytics: click attribution, query refinements, autocomplete and catalog coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click, is_search
from shoptrail.operators.moves import SESSION_KEY
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ordered import as_of_join, with_lead_values
from shoptrail.plans.ranges import repartition_evenly
from shoptrail.plans.ranking import argmax, top_per_group
from shoptrail.storage.scratch import materialize


def _normalize_keyword() -> Column:
    """Trim and lowercase the search keyword."""
    return F.lower(F.trim("search_keyword"))


def compute_keyword_click_stats(actions: DataFrame) -> DataFrame:
    """Compute search, session and attributed click counts and the most clicked category per keyword."""
    base_columns = [*SESSION_KEY, "action_time"]
    searches = materialize(
        actions.filter(is_search()).select(
            *base_columns, _normalize_keyword().alias("keyword")
        )
    )
    clicks = actions.filter(is_click()).select(*base_columns, "click_category_id")
    click_stats = (
        as_of_join(clicks, searches, SESSION_KEY)
        .groupBy("match.keyword", "click_category_id")
        .agg(F.count("*").alias("clicks"))
        .groupBy("keyword")
        .agg(
            F.sum("clicks").alias("click_count"),
            argmax("click_category_id", F.col("clicks")).alias("top_category_id"),
        )
    )
    search_stats = searches.groupBy("keyword").agg(
        F.count("*").alias("search_count"),
        F.count_distinct(*SESSION_KEY).alias("session_count"),
    )
    return search_stats.join(click_stats, "keyword", "left").fillna(0, ["click_count"])


def keyword_refinements(actions: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` refinements of each keyword, ranked by session count.

    A refinement is a different keyword searched next with no click in between, which suggests a
    misspelling or a missing synonym. Within the same second, searches sort before clicks and are
    ordered by keyword.
    """
    steps = actions.withColumns(
        {"clicked": is_click(), "keyword": F.when(is_search(), _normalize_keyword())}
    )

    def extract_refinements(ordered: DataFrame) -> DataFrame:
        changed = ordered.filter(F.col("keyword") != F.col("next_1"))
        return changed.select(
            *SESSION_KEY, "keyword", F.col("next_1").alias("next_keyword")
        ).distinct()

    refinements = with_lead_values(
        steps,
        SESSION_KEY,
        ["action_time", "clicked", "keyword"],
        F.col("keyword"),
        where=is_search() | is_click(),
        per_key=extract_refinements,
    )
    counts = refinements.groupBy("keyword", "next_keyword").agg(
        F.count("*").alias("session_count")
    )
    return top_per_group(
        counts, ["keyword"], [F.desc("session_count"), "next_keyword"], n
    )


def keyword_suggestions(
    actions: DataFrame, n: int = 5, min_users: int = 2
) -> DataFrame:
    """Return the top ``n`` autocomplete suggestions per keyword prefix, ranked by distinct users.

    Keywords with fewer than ``min_users`` users are excluded to avoid exposing one user's queries.
    """
    keywords = (
        actions.filter(is_search())
        .groupBy(_normalize_keyword().alias("keyword"))
        .agg(F.count_distinct("user_id").alias("user_count"))
        .filter((F.col("user_count") >= min_users) & (F.col("keyword") != ""))
    )
    prefix_length = F.explode(F.sequence(F.lit(1), F.length("keyword")))
    exploded = repartition_evenly(keywords).withColumn("typed", prefix_length)
    prefixes = exploded.select(
        F.left("keyword", "typed").alias("typed_text"), *keywords.columns
    )
    return top_per_group(prefixes, ["typed_text"], [F.desc("user_count"), "keyword"], n)


def _distinct_words(column: str) -> Column:
    words = F.regexp_extract_all(F.lower(column), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    return F.sort_array(F.array_distinct(words))


def catalog_gaps(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute search volume and product name matches for each distinct set of query words.

    A common word may match much of the catalog, so a query is never joined to products on its most
    frequent word. Products that share only that word have an overlap of one and are covered by the
    per-word statistics. Any better match is found by joining on one of the rarer words.
    """
    terms_column = "search_terms"
    words = F.split("search_terms", " ")
    searches = materialize(
        actions.filter(is_search())
        .groupBy(
            F.array_join(_distinct_words("search_keyword"), " ").alias(terms_column)
        )
        .agg(
            F.count("*").alias("search_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .filter(F.col(terms_column) != "")
    )
    tokenized_names = products.select(
        "product_id", _distinct_words("product_name").alias("name")
    ).distinct()
    postings = materialize(tokenized_names).withColumn("word", F.explode("name"))
    word_stats = postings.groupBy("word").agg(
        F.count("*").alias("uses"), F.min("product_id").alias("first")
    )
    query_words = searches.select(terms_column, F.explode(words).alias("word"))
    query_words = skew_join(query_words, word_stats, ["word"], "left")
    frequency_window = Window.partitionBy(terms_column).orderBy(F.desc("uses"), "word")
    query_words = materialize(
        query_words.withColumn("commonest", F.row_number().over(frequency_window) == 1)
    )

    shared_word_count = F.size(F.array_intersect(words, "name"))
    rare_word_matches = skew_join(
        query_words.filter("NOT commonest"), postings, ["word"]
    ).select(
        terms_column,
        shared_word_count.alias("shared"),
        "product_id",
        F.lit(1).alias("uses"),
        F.lit(0).alias("unknown"),
    )
    per_word_matches = query_words.select(
        terms_column, F.lit(1), "first", "uses", F.isnull("uses").cast("int")
    )
    match_sort_key = F.when(
        F.isnotnull("product_id"), F.struct(-F.col("shared"), "product_id")
    )
    full_match_count = F.sum(F.when(F.col("shared") == F.size(words), F.col("uses")))
    # A product containing every query word matches once per rarer word, so correct for the overcount.
    product_count = F.coalesce(
        full_match_count / F.greatest(F.size(words) - 1, F.lit(1)), F.lit(0)
    )
    matches = rare_word_matches.union(per_word_matches).groupBy(terms_column)
    return searches.join(
        matches.agg(
            product_count.cast("bigint").alias("product_count"),
            F.sum("unknown").alias("unknown_word_count"),
            F.min(match_sort_key)["product_id"].alias("closest_product_id"),
        ),
        terms_column,
    )
