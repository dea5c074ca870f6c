"""Reviews: previews, summaries, rankings, and applying posts, deletions and likes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import functions as bf
from .catalog import review_stats
from .relational import assign_ids, first_per_key, global_rank, rank_within, scalar, segmented_rank

REVIEW_ROW = ["product_id", "rank", "review_id", "user_name", "score", "contents", "created_at"]


def _known_product_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return reviews.join(products.select("product_id"), "product_id", "left_semi")


def _with_author(reviews: DataFrame, users: DataFrame) -> DataFrame:
    return reviews.join(users.select("user_id", "user_name"), "user_id", "left")


def review_preview(reviews: DataFrame, users: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """First ``k`` reviews of each product by ``review_id``; each product is cut to ``k`` rows
    before the shuffle, so a product with very many reviews costs no more than others."""
    top = rank_within(reviews, ["product_id"], [F.col("review_id")], limit=k)
    return _with_author(_known_product_reviews(top, products), users).select(*REVIEW_ROW)


def review_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    stats = review_stats(reviews)
    return products.select("product_id", "review_count").join(stats, "product_id").select(
        "product_id", bf.rounded_mean("score_total", "reviews_found").alias("avg_score"),
        "review_count", "reviews_found",
    )


def ranked_reviews(reviews: DataFrame, users: DataFrame, products: DataFrame, by: str) -> DataFrame:
    """All reviews of each product ranked by ``likes`` or ``recent``, newest or most liked first.

    Uses :func:`segmented_rank`, so one product holding most reviews is still ranked in parallel.
    """
    order = {
        "likes": [F.col("like_count").desc(), F.col("review_id")],
        "recent": [F.col("created_at").desc(), F.col("review_id")],
    }[by]
    ranked = segmented_rank(_known_product_reviews(reviews, products), ["product_id"], order)
    return _with_author(ranked, users).select(*REVIEW_ROW, bf.likes_label("like_count").alias("likes_label"))


def review_pages(reviews: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """One document per reviewed product: mean score, stored count and its reviews by likes."""
    summary = review_summary(reviews, products)
    ranked = ranked_reviews(reviews, users, products, "likes")
    docs = ranked.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "review_id", "user_name", "score", "contents",
                                             "created_at", "likes_label"))).alias("entries")
    )
    fields = ["review_id", "user_name", "score", "contents", "created_at", "likes_label"]
    return summary.join(docs, "product_id").select(
        "product_id", "avg_score", "review_count",
        F.transform("entries", lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias("reviews"),
    )


# ---- applying review posts -------------------------------------------------------------

def review_post_outcomes(posts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Judge each post; accepted ones get a new ``review_id`` above all existing ids, rising with seq."""
    status = bf.classify([
        (F.col("user_id").isNull() | F.col("product_id").isNull(), "invalid_command"),
        (bf.empty("contents"), "missing_contents"),
        (F.col("score").isNull() | (F.col("score") == 0), "missing_score"),
        (F.col("score") > 5, "score_too_high"),
    ])
    base = scalar(reviews, F.max("review_id"), 0) + 1
    judged = posts.withColumn("status", status)
    return assign_ids(judged, F.col("status") == "ok", base, "review_id").select(
        "seq", "status", "user_id", "product_id", "score", "review_id", "contents", "ts")


def apply_review_posts(reviews: DataFrame, outcomes: DataFrame) -> DataFrame:
    added = outcomes.filter(F.col("status") == "ok").select(
        "review_id", "user_id", "product_id", "contents", "score", F.lit(0).cast("long").alias("like_count"),
        F.col("ts").alias("created_at"),
    )
    return reviews.unionByName(added)


# ---- applying review deletions ---------------------------------------------------------

def review_delete_outcomes(deletes: DataFrame, reviews: DataFrame) -> DataFrame:
    """The first valid delete of a user-product pair removes all its reviews; later ones find none."""
    valid = deletes.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    firsts = first_per_key(valid, ["user_id", "product_id"])
    counts = reviews.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    j = deletes.join(firsts, ["user_id", "product_id"], "left").join(counts, ["user_id", "product_id"], "left")
    status = (
        F.when(F.col("user_id").isNull() | F.col("product_id").isNull(), F.lit("invalid_command"))
        .when(F.col("n").isNull() | (F.col("seq") != F.col("first_seq")), F.lit("not_found"))
        .otherwise(F.lit("ok"))
    )
    j = j.withColumn("status", status)
    return j.select(
        "seq", "status", "user_id", "product_id",
        F.when(F.col("status") == "ok", F.col("n")).otherwise(F.lit(0)).cast("long").alias("deleted"),
    )


def apply_review_deletes(reviews: DataFrame, outcomes: DataFrame) -> DataFrame:
    gone = outcomes.filter(F.col("status") == "ok").select("user_id", "product_id")
    return reviews.join(gone, ["user_id", "product_id"], "left_anti")


# ---- applying review likes -------------------------------------------------------------

def _flag(keys: DataFrame, key: str, name: str) -> DataFrame:
    return keys.select(key).distinct().withColumn(name, F.lit(True))


def review_like_outcomes(likes: DataFrame, reviews: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    j = (
        likes.join(_flag(users, "user_id", "_u"), "user_id", "left")
        .join(_flag(reviews, "review_id", "_r"), "review_id", "left")
        .join(_flag(products, "product_id", "_p"), "product_id", "left")
    )
    status = bf.classify([
        (F.col("_u").isNull(), "unknown_user"),
        (F.col("_r").isNull(), "unknown_review"),
        (F.col("_p").isNull(), "unknown_product"),
    ])
    return j.select("seq", status.alias("status"), "user_id", "review_id", "product_id")


def apply_review_likes(reviews: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Raise each review's like counter by its successful likes (combined map-side per review)."""
    gained = outcomes.filter(F.col("status") == "ok").groupBy("review_id").agg(F.count(F.lit(1)).alias("gained"))
    return reviews.join(gained, "review_id", "left").withColumn(
        "like_count", F.col("like_count") + F.coalesce("gained", F.lit(0))
    ).drop("gained").select(*reviews.columns)


def new_like_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("status") == "ok").select("user_id", "review_id", "product_id")


# ---- applying product clicks -----------------------------------------------------------

def click_outcomes(clicks: DataFrame, products: DataFrame) -> DataFrame:
    j = clicks.join(_flag(products, "product_id", "_p"), "product_id", "left")
    return j.select("seq", F.when(F.col("_p"), F.lit("ok")).otherwise(F.lit("unknown_product")).alias("status"),
                    "user_id", "product_id")


def new_viewer_pairs(outcomes: DataFrame, product_clicks: DataFrame) -> DataFrame:
    """Distinct (user, product) pairs of valid clicks not yet recorded."""
    pairs = outcomes.filter((F.col("status") == "ok") & F.col("user_id").isNotNull()).select(
        "user_id", "product_id").distinct()
    return pairs.join(product_clicks.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")


def add_clicks(counters: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``(product_id, click_count)`` raised by the valid clicks, combined map-side per product."""
    gained = outcomes.filter(F.col("status") == "ok").groupBy("product_id").agg(F.count(F.lit(1)).alias("gained"))
    return counters.select("product_id", "click_count").join(gained, "product_id", "left").select(
        "product_id", (F.col("click_count") + F.coalesce("gained", F.lit(0))).alias("click_count"))


def click_counters(products: DataFrame, outcomes: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Per product: stored clicks plus valid clicks, and the number of first-time viewers."""
    viewers = new_pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("new_viewers"))
    return add_clicks(products, outcomes).join(viewers, "product_id", "left").select(
        "product_id", "click_count", F.coalesce("new_viewers", F.lit(0)).cast("long").alias("new_viewers"))


def apply_click_counters(products: DataFrame, counters: DataFrame) -> DataFrame:
    return products.drop("click_count").join(counters.select("product_id", "click_count"), "product_id").select(
        *products.columns)


def recount_reviews(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each product's stored and real number of reviews, and its best-seller place by either."""
    real = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"))
    counts = products.select("product_id", F.col("review_count").alias("stored_count")).join(real, "product_id", "left").withColumn(
        "review_count", F.coalesce("review_count", F.lit(0)).cast("long"))
    for rank, count in (("old_rank", "stored_count"), ("new_rank", "review_count")):
        counts = global_rank(counts, [F.col(count).desc(), F.col("product_id")], rank).withColumn(rank, F.col(rank).cast("int"))
    return counts.select("product_id", "stored_count", "review_count", "old_rank", "new_rank")
