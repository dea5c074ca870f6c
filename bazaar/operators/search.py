"""Product search by term, search-term rankings, and applying the log's searches.

A product matches a term when its name contains the term ignoring case, where ``%`` in the
term stands for any run of characters, ``_`` for one character, and a backslash is literal.

Matching many terms against many products is a theta join.  Instead of comparing every pair,
each term is reduced to one n-gram (n <= 3) of its longest literal part, chosen as the gram
fewest products contain.  An equi-join of terms and products on that gram yields the
candidates, and the exact pattern is checked on those only.  A term of wildcards alone keys on
the empty gram, which every product carries.  Its output is up to every product, so each gram's
candidates are spread over as many tasks as they need.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import functions as bf
from .relational import fan_out_join, global_rank, scalar, segmented_rank, top_k

GRAM = 3


def like_pattern(term: str | Column) -> Column:
    """Spark LIKE pattern for "contains ``term``" with the backslash taken literally."""
    return F.concat(F.lit("%"), F.replace(F.lower(bf.col(term)), F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def contains_term(name: Column, term: str | Column) -> Column:
    """Whether the lower-cased ``name`` contains ``term``; only terms with wildcards need a pattern of their own."""
    low = F.lower(bf.col(term))
    return F.when(low.rlike("[%_]"), F.like(name, like_pattern(term))).otherwise(F.contains(name, low))


def _grams(text: Column, n: int) -> Column:
    length = F.length(text)
    return F.when(
        length >= n, F.transform(F.sequence(F.lit(1), length - (n - 1)), lambda i: F.substr(text, i, F.lit(n)))
    ).otherwise(F.array().cast("array<string>"))


def product_grams(products: DataFrame, lengths: tuple[int, ...] = (0, 1, 2, 3), keep: str = "product_id") -> DataFrame:
    """``keep`` and ``gram`` for every distinct gram of the lower-cased name of each length in
    ``lengths`` (0 stands for the empty gram every product carries)."""
    low = F.lower(F.col("product_name"))
    parts = [_grams(low, n) if n > 0 else F.array(F.lit("")) for n in lengths]
    grams = F.array_distinct(F.concat(*parts)) if len(parts) > 1 else F.array_distinct(parts[0])
    return products.select(keep, F.explode(grams).alias("gram"))


def _term_grams(terms: DataFrame) -> DataFrame:
    """``(term, gram)`` for each n-gram (n = min(3, length)) of each term's longest literal part."""
    low = F.lower(F.col("term"))
    segments = F.split(low, "[%_]")
    longest = F.aggregate(segments, F.lit(""), lambda acc, s: F.when(F.length(s) > F.length(acc), s).otherwise(acc))
    t = terms.select("term").distinct().withColumn("_seg", longest)
    n = F.least(F.length("_seg"), F.lit(GRAM))
    own = F.when(n == 0, F.array(F.lit(""))).otherwise(
        F.transform(F.sequence(F.lit(1), F.length("_seg") - n + 1), lambda i: F.substr(F.col("_seg"), i, n))
    )
    return t.select("term", F.explode(F.array_distinct(own)).alias("gram"))


def term_keys(term_grams: DataFrame, grams: DataFrame) -> DataFrame:
    """For each term, the gram of its longest literal part that fewest products hold."""
    freq = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    scored = term_grams.join(freq, "gram", "left").withColumn("df", F.coalesce("df", F.lit(0)))
    return scored.groupBy("term").agg(F.min_by("gram", F.struct("df", "gram")).alias("gram"))


def _gram_lengths(term_grams: DataFrame) -> tuple[int, ...]:
    """Lengths of the grams that terms need: at most four distinct values, usually just 3."""
    return tuple(sorted(r["n"] for r in term_grams.select(F.length("gram").alias("n")).distinct().collect()))


def term_matches(terms: DataFrame, products: DataFrame) -> DataFrame:
    """``(term, product_id)`` for every distinct ``term`` and every product whose name contains it."""
    term_grams = _term_grams(terms)
    lengths = _gram_lengths(term_grams)
    if not lengths:
        return terms.sparkSession.createDataFrame([], "term string, product_id long")
    grams = product_grams(products, lengths)
    candidates = fan_out_join(grams, term_keys(term_grams, grams), "gram").select("term", "product_id")
    names = products.select("product_id", "product_name")
    return candidates.join(names, "product_id").filter(
        contains_term(F.lower("product_name"), "term")
    ).select("term", "product_id")


def terms_found(terms: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct ``term`` that some product's name contains.

    The semi-join leaves a term at its first match.  A term of wildcards alone needs only a name that
    is long enough.
    """
    names = products.select(F.lower("product_name").alias("product_name")).distinct()
    term_grams = _term_grams(terms)
    longest = scalar(names, F.max(F.length("product_name")), -1)
    found = term_grams.filter((F.col("gram") == "") & (F.length(F.replace("term", F.lit("%"), F.lit(""))) <= longest)).select("term")
    literal = term_grams.filter(F.col("gram") != "")
    lengths = _gram_lengths(literal)
    if not lengths:
        return found
    grams = product_grams(names, lengths, "product_name")
    keys = term_keys(literal, grams)
    contains = (keys["gram"] == grams["gram"]) & contains_term(grams["product_name"], keys["term"])
    return found.unionByName(keys.join(grams, contains, "left_semi").select("term"))


def ranked_matches(matches: DataFrame, products: DataFrame) -> DataFrame:
    """``term, rank, product_id``: each term's products in display order (stored review count, then id).

    A term that finds most of the catalogue is ranked by several tasks.
    """
    counted = matches.join(products.select("product_id", "review_count"), "product_id")
    return segmented_rank(counted, ["term"], [F.col("review_count").desc(), F.col("product_id")]).select(
        "term", "rank", "product_id")


def search_products(search_terms: DataFrame, cards: DataFrame, products: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """For each stored term, its matching products ranked by stored review count, as cards."""
    ranked = ranked_matches(term_matches(search_terms.select("term"), products), products).join(cards, "product_id")
    arrival = bf.arrival_date(as_of)
    return ranked.select(
        "term", "rank", "product_id", "product_name", "image_url", "price", "avg_score", "review_count",
        "is_exclusive", arrival.alias("arrival_date"),
        bf.arrival_label(arrival, bf.DAY_AFTER_TOMORROW + " ").alias("arrival_label"),
    )


def popular_terms(search_terms: DataFrame) -> DataFrame:
    ranked = global_rank(search_terms.select("term", "search_count"), [F.col("search_count").desc(), F.col("term")]).withColumn(
        "rank", F.col("rank").cast("int"))
    return ranked.select("rank", "term", "search_count")


def recent_terms(search_terms: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(search_terms.select("term", "created_at"), [F.col("created_at").desc(), F.col("term")], k)
    return ranked.select(F.col("rank").cast("int"), "term", "created_at")


# ---- applying searches ------------------------------------------------------------------

def term_key(term: str | Column) -> Column:
    """Terms are equal when equal after lower-casing and dropping trailing spaces."""
    return F.rtrim(F.lower(bf.col(term)))


def typed_terms(searches: DataFrame) -> DataFrame:
    """The ``term`` of each search that names a user and a term."""
    return searches.filter(F.col("user_id").isNotNull() & ~bf.empty("term")).select("term")


def search_outcomes(searches: DataFrame, search_terms: DataFrame, products: DataFrame,
                    matches: DataFrame | None = None) -> DataFrame:
    """Status of every search as if applied one by one in ``seq`` order.

    A term equal to a stored one is counted.  Otherwise the first search of that term whose text
    finds a product adds it, earlier ones found nothing and later ones are counted; so the whole
    log needs one grouped minimum per new term instead of a sequential pass.  ``matches`` may
    hand in :func:`term_matches` already computed for (at least) the searches' terms.
    """
    stored = search_terms.groupBy(term_key("term").alias("key")).agg(F.min("term").alias("stored_term"))
    s = searches.withColumn("key", term_key("term")).join(stored, "key", "left")
    valid = F.col("user_id").isNotNull() & ~bf.empty("term")
    new = s.filter(valid & F.col("stored_term").isNull())
    found = matches.select("term").distinct() if matches is not None else terms_found(new.select("term"), products)
    first_added = new.join(found, "term", "left_semi").groupBy("key").agg(F.min("seq").alias("added_seq"))
    s = s.join(first_added, "key", "left")
    status = (
        F.when(F.col("user_id").isNull(), F.lit("invalid_command"))
        .when(bf.empty("term"), F.lit("missing_term"))
        .when(F.col("stored_term").isNotNull(), F.lit("counted"))
        .when(F.col("added_seq").isNull(), F.lit("no_results"))
        .when(F.col("seq") == F.col("added_seq"), F.lit("added"))
        .when(F.col("seq") > F.col("added_seq"), F.lit("counted"))
        .otherwise(F.lit("no_results"))
    )
    return s.select("seq", "ts", "user_id", "term", "key", "stored_term", status.alias("status"))


def apply_searches(search_terms: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Next stored terms: counts raised, and accepted new terms stored lower-cased."""
    counted = outcomes.filter(F.col("status") == "counted")
    old_gain = counted.filter(F.col("stored_term").isNotNull()).groupBy(F.col("stored_term").alias("term")).agg(
        F.count(F.lit(1)).alias("gain"))
    old = search_terms.join(old_gain, "term", "left").select(
        "term", "first_user_id", (F.col("search_count") + F.coalesce("gain", F.lit(0))).alias("search_count"),
        "created_at")
    new_gain = counted.filter(F.col("stored_term").isNull()).groupBy("key").agg(F.count(F.lit(1)).alias("gain"))
    added = outcomes.filter(F.col("status") == "added").join(new_gain, "key", "left").select(
        F.lower("term").alias("term"), F.col("user_id").alias("first_user_id"),
        (F.lit(1) + F.coalesce("gain", F.lit(0))).cast("long").alias("search_count"), F.col("ts").alias("created_at"))
    return old.unionByName(added)


def search_request_hits(outcomes: DataFrame, products: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Products each accepted search showed, in display order.

    Products are ranked once per typed term; the list then goes to each search of that term.
    """
    accepted = outcomes.filter(F.col("status").isin("counted", "added")).select("seq", "user_id", "term")
    hits = matches if matches is not None else term_matches(accepted.select("term"), products)
    return fan_out_join(accepted, ranked_matches(hits, products), "term").select("seq", "user_id", "term", "rank", "product_id")
