"""Words that set unhappy customers' survey comments apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK = r"https?://[^ \t\r\n]*"
#: A letter of any script, and the letters and combining marks after it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def comment_terms(surveys: DataFrame) -> DataFrame:
    """Per word: detractors' and promoters' responses with it, and the odds ratio between them.

    Takes commented responses of known users. A word counts once per response, in lower case;
    links are left out. Above 1, detractors use the word more. Half a response is added to each
    count, so that words of one side only have a ratio too.
    """
    kind = F.col("nps_category")
    commented = surveys.where(F.col("is_known_user") & kind.isin("detractor", "promoter")
                              & F.col("comment_text_clean").isNotNull())
    totals = commented.agg(F.count_if(kind == "detractor").alias("all_d"), F.count_if(kind == "promoter").alias("all_p"))
    plain = F.regexp_replace(F.lower("comment_text_clean"), LINK, "")
    words = commented.select(kind, F.explode(F.array_distinct(
        F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)))).alias("word"))
    counts = words.groupBy("word").agg(F.count_if(kind == "detractor").alias("detractor_responses"),
                                       F.count_if(kind == "promoter").alias("promoter_responses"))

    def odds(count: str, total: str):
        return (F.col(count) + 0.5) / (F.col(total) - F.col(count) + 0.5)

    # The totals are a single row.
    return counts.join(F.broadcast(totals)).select(
        "word", "detractor_responses", "promoter_responses",
        (odds("detractor_responses", "all_d") / odds("promoter_responses", "all_p")).alias("odds_ratio"))
