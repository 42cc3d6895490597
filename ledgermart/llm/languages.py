"""Language profiles: character-class and common-term frequencies in typical prose."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    size,
)

from ledgermart.llm.text import CHARACTER_CLASSES, character_class_counts, null_as_empty


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of character classes ("other" last) and common terms among all terms."""

    class_shares: Sequence[float]
    term_shares: Mapping[str, float]


def extract_terms(text: Column | str) -> Column:
    """Tokenise text into lowercase runs of letters and digits."""
    return regexp_extract_all(lower(null_as_empty(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _parse_percentages(entries: str) -> dict[str, float]:
    return {
        term: float(percent) / 100
        for term, percent in map(str.split, entries.split(","))
    }


# Rounded frequencies in written prose. Classes: lower, space, punctuation, upper, digit, other.
# Terms: the most frequent function words, as a percentage of all terms.
PROSE_PROFILES = {
    "de": LanguageProfile(
        (0.785, 0.140, 0.027, 0.040, 0.007, 0.001),
        _parse_percentages(
            "der 3.2, die 3.1, und 2.4, in 1.7, den 1.1, von 1.0, zu 1.0, das 1.0, mit 0.9,"
            "sich 0.8, des 0.7, auf 0.7, für 0.7, ist 0.7, im 0.7, dem 0.6, nicht 0.6, ein 0.6"
        ),
    ),
    "en": LanguageProfile(
        (0.770, 0.170, 0.027, 0.025, 0.007, 0.001),
        _parse_percentages(
            "the 6.0, of 3.1, and 2.7, to 2.5, a 2.1, in 1.9, that 1.1, is 1.0, it 1.0,"
            "for 0.9, was 0.9, on 0.7, with 0.7, as 0.6, be 0.6, by 0.5, at 0.5, this 0.5"
        ),
    ),
    "es": LanguageProfile(
        (0.780, 0.165, 0.025, 0.022, 0.007, 0.001),
        _parse_percentages(
            "de 6.5, la 4.0, que 3.0, el 3.0, en 2.7, y 2.7, a 2.1, los 1.7, se 1.3,"
            "del 1.2, las 1.1, un 1.1, por 1.0, con 1.0, no 1.0, una 0.9, su 0.7, para 0.7"
        ),
    ),
    "fr": LanguageProfile(
        (0.777, 0.160, 0.035, 0.020, 0.007, 0.001),
        _parse_percentages(
            "de 5.0, la 2.7, le 2.2, et 2.0, les 1.8, à 1.8, des 1.6, en 1.3, un 1.1,"
            "du 1.1, une 0.9, est 0.9, que 0.9, pour 0.7, qui 0.7, dans 0.7, par 0.6, au 0.6"
        ),
    ),
}


def learn_profiles(
    reference_docs: DataFrame,
    languages: Sequence[str],
    *,
    common_terms: int = 18,
    text: str = "text",
    language: str = "lang",
) -> dict[str, LanguageProfile]:
    """Compute a profile for each of `languages` from all of its trusted reference documents.

    Languages with no terms are omitted. Ties in term frequency are broken alphabetically. At most
    `common_terms` + 1 rows per language are collected to the driver.
    """
    docs = reference_docs.select(
        col(language).alias("language"), null_as_empty(text).alias("text")
    )
    docs = docs.where(col("language").isin(list(languages)))
    class_sums = (F.sum(col("classes")[i]) for i in range(len(CHARACTER_CLASSES) + 1))
    totals = (
        docs.withColumn("classes", character_class_counts(col("text")))
        .groupBy("language")
        .agg(array(*class_sums), F.sum(size(extract_terms("text"))))
    )
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("count"), "term")
    )
    term_counts = docs.select("language", explode(extract_terms("text")).alias("term"))
    term_counts = (
        term_counts.groupBy("language", "term").count().withColumn("rank", rank)
    )
    top_terms = term_counts.where(col("rank") <= common_terms).drop("rank").collect()
    return {
        lang: LanguageProfile(
            tuple(count / sum(class_counts) for count in class_counts),
            {
                term: count / num_terms
                for term_lang, term, count in top_terms
                if term_lang == lang
            },
        )
        for lang, class_counts, num_terms in totals.collect()
        if num_terms
    }
