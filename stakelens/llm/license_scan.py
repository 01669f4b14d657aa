"""Find licences by the digest of whole texts in a canonical form, and the notices that name one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.licenses import license_notices, license_texts

# Spellings that licence texts use for the same word or address.
SPELLINGS = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-infringement", "noninfringement"),
    ("organisation", "organization"),
    ("http://", "https://"),
    ("and/or", "and"),
    ("&", "and"),
    ("+", " or later"),
]

LICENSES = license_texts()
NOTICES = license_notices()

# Titles that a licence's text has in some copies only.
TITLE = (
    r"^(?:(?:the )?(?:mit no attribution|mit license(?: mit)?|isc license(?: isc)?|zlib license|zero clause bsd|bsd zero clause license"
    r"|(?:new |modified |simplified )?bsd (?:[23] clause )?(?:simplified |new or revised )?license|[23] clause bsd license"
    r"|apache license version 2 0 january 2004 https www apache org licenses(?: license 2 0)?) )+"
)

# Who gives the licence, between words that stay, and the numbers of BSD conditions.
PARTIES = r"\b(provided by|in no event shall|neither the names? of) .{1,200}? (as is|be liable|be held liable|may be used)\b"
NUMBERS = r"\b[1-4] (redistributions (?:of|in)|neither the name)\b"

TAG = "spdx license identifier "


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower case, words only, one spelling each, without copyright lines.

    A copyright line starts with the word and has the sign, a year or a place for one.
    """
    lower = F.lower(text)
    for other, usual in SPELLINGS:
        lower = F.replace(lower, F.lit(other), F.lit(usual))
    marked = F.replace(F.replace(lower, F.lit("(c)"), F.lit("copyright")), F.lit("©"), F.lit("copyright"))
    words = F.regexp_replace(marked, r"[^\p{L}\p{N}\n]+", " ")
    lines = F.transform(F.split(words, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(r"^copyright (copyright\b|.*\b(\d{4}|yyyy|year)\b)|^all rights reserved$"))


def _whole(lines: Column) -> Column:
    """The digest of a whole text, whatever its title and whoever gives the licence."""
    text = F.regexp_replace(F.array_join(lines, " "), TITLE, "")
    return F.sha2(F.regexp_replace(F.regexp_replace(text, PARTIES, "$1 $2"), NUMBERS, "$1"), 256)


def known_digests(spark: SparkSession, licenses: list[tuple[str, str]]) -> DataFrame:
    """One row for each digest of a known text: ``digest, license``."""
    rows = spark.createDataFrame(licenses, "license string, text string")
    return rows.groupBy(_whole(canonical_lines(F.col("text"))).alias("digest")).agg(F.min("license").alias("license"))


def _start(text: Column) -> Column:
    return F.substring_index(text, " ", 2)


def known_notices(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """One row for each notice in canonical form: ``notice, stated``."""
    rows = spark.createDataFrame(notices, "license string, text string")
    return rows.groupBy(F.array_join(canonical_lines(F.col("text")), " ").alias("notice")).agg(F.min("license").alias("stated"))


def _passages(starts: list[str], longest: int) -> Column:
    """What may be a notice: from each of the ``lines`` that can begin one to each line end within ``longest`` characters.

    The terms of an SPDX expression are passages of their own. Returns an
    array of ``place, notice``.
    """
    places = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: _start(F.get("lines", i - 1)).isin(starts))

    def passages(place: Column) -> Column:
        line = F.get("lines", place - 1)
        terms = F.split(F.substr(line, F.lit(len(TAG) + 1)), " (?:or(?! later)|and|with) ")
        tags = F.transform(terms, lambda term, k: F.struct((place * 1000 + k).alias("place"), F.concat(F.lit(TAG), term).alias("notice")))
        # A line that is cut here is too long for any notice.
        near = F.split(F.left(F.array_join(F.slice("lines", place, F.lit(longest)), "\n"), F.lit(longest + 1)), "\n")
        ends = F.transform(near, lambda _, k: F.struct((place * 1000).alias("place"), F.array_join(F.slice(near, F.lit(1), k + 1), " ").alias("notice")))
        return F.when(line.startswith(TAG), tags).otherwise(ends)

    return F.when(F.size("lines") > 0, F.flatten(F.transform(places, passages)))


def scan_licenses(
    documents: DataFrame, licenses: list[tuple[str, str]] | None = None, notices: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Name the licences that documents are, or state on lines of their own.

    Texts are brought to a canonical form. A whole text is joined by digest to
    ``licenses`` and ``notices`` (identifier, text). A notice is also found
    inside a text, however it is wrapped, if it begins and ends with a line;
    nothing is matched in part. The known texts are lists given by the caller,
    so their tables are small enough to send to every task.

    Returns one row per row of ``documents``: ``doc_id``, ``license`` (the
    identifier if the whole text is a licence, else null), ``notices`` (sorted
    identifiers that lines state) and ``n_notices`` (such statements). Some
    licences end with a sample notice, which counts like any other. Null and
    empty texts state nothing. Rows that repeat a doc_id share the notices of
    all of them; rows without one have none. Other columns are ignored; an
    empty table gives an empty result.
    """
    spark = documents.sparkSession
    licenses, notices = LICENSES if licenses is None else licenses, NOTICES if notices is None else notices
    known = F.broadcast(known_digests(spark, licenses + notices))
    stating = known_notices(spark, notices)
    # A notice may be broken after its first word.
    words = F.array(_start(F.col("notice")), F.substring_index("notice", " ", 1))
    starts, longest = stating.agg(F.array_distinct(F.flatten(F.collect_set(words))), F.coalesce(F.max(F.length("notice")), F.lit(0))).first()
    lines = documents.select("doc_id", canonical_lines(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("lines"))
    stated = (
        lines.select("doc_id", F.monotonically_increasing_id().alias("row"), F.inline(_passages(starts, longest)))
        .join(F.broadcast(stating), "notice")
        .groupBy("doc_id", "row", "place")
        .agg(F.max_by("stated", F.length("notice")).alias("stated"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("stated")).alias("notices"), F.count(F.lit(1)).alias("n_notices"))
    )
    return (
        lines.select("doc_id", _whole(F.col("lines")).alias("digest"))
        .join(known, "digest", "left")
        .join(stated, "doc_id", "left")
        .select(
            "doc_id",
            "license",
            F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
            F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        )
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences of every document of the ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
