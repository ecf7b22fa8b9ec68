"""What review messages say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exact import count_where


def complaint_words(m) -> DataFrame:
    """How much more often reviews with a word have one star than reviews with a message in general.

    A word is a longest run of letters, lower-cased, and counts once a review; repeated
    copies of a review count once. The lift is NULL if no review has one star.
    """
    reviews = (m.order_reviews.where("review_comment_message is not null")
               .dropDuplicates(["review_id", "order_id"])
               .select("review_comment_message", (F.col("review_score") == 1).alias("one_star")))
    words = F.transform(F.regexp_extract_all("review_comment_message", F.lit(r"\p{L}+"), 0), F.lower)
    share = reviews.select(count_where(F.col("one_star")) / F.count(F.lit(1))).scalar()
    counts = (reviews.select("one_star", F.explode(F.array_distinct(words)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("reviews"),
                                   count_where(F.col("one_star")).alias("one_star_reviews")))
    return counts.withColumn("one_star_lift", F.try_divide(F.col("one_star_reviews") / F.col("reviews"), share))
