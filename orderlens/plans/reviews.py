"""Words that set bad reviews apart from good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.exprs import round_half_away
from orderlens.operators.stats import scalar


def complaint_words(reviews: DataFrame, bad_upto: int = 2, good_from: int = 4) -> DataFrame:
    """Per word of the reviews' titles and messages: bad and good reviews that hold it, and its log odds in bad ones.

    A word is a run of letters of any script, in lower case. A review counts once for each of its words. Half a review
    is added to every count, so that words of one kind of review only have finite odds.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)")), F.lower))
    judged = reviews.dropDuplicates(["review_id", "order_id"]).select(
        F.when(F.col("review_score") <= bad_upto, 1).when(F.col("review_score") >= good_from, 0).alias("bad"), words.alias("words"),
    ).filter(F.col("bad").isNotNull() & (F.size("words") > 0))
    total = scalar(judged, bad=F.count_if(F.col("bad") == 1), good=F.count_if(F.col("bad") == 0))
    counts = judged.select("bad", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if(F.col("bad") == 1).alias("bad_reviews"), F.count_if(F.col("bad") == 0).alias("good_reviews"))
    log_odds = [F.log((F.col(n) + 0.5) / (total.getField(kind) - F.col(n) + 0.5))
                for kind, n in (("bad", "bad_reviews"), ("good", "good_reviews"))]
    return counts.withColumn("log_odds", round_half_away(log_odds[0] - log_odds[1], 4))
