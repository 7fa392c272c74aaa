"""License detection by canonical digest, without Python UDFs.

Each text is canonicalized following the SPDX matching guidelines, then joined to known licenses on
its SHA-256 digest. Matching is exact: changing one word of the terms prevents a match. In addition
to the full text, any span of whole lines that shares a prefix with a known text is looked up
separately. This detects notices and file headers in ordinary documents regardless of line
wrapping. Only digests are shuffled, never texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenscope.llm.license_catalog import get_license_texts
from kitchenscope.llm.tables import row_key, write_checkpoint
from kitchenscope.llm.text import let, text_or_empty

# Maps spelling variants to their canonical form, lowercased and without spaces or punctuation.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# The patterns below expect lowercase text with a newline before every line.
# A copyright line must have a symbol, year or placeholder, so wrapped license terms do not match.
_COPYRIGHT = r"(?:copyright[ \t:]*+(?:\(c\)|[©0-9<\[{])|©|\(c\)[ \t]*+[0-9]{4})[^\n]*+"
_RESERVATION = r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+(?=\n|\z))?"
_LIST_NUMBER = r"\(?(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)]"
_LIST_MARK = rf"{_LIST_NUMBER}(?=[ \t]++\p{{L}})"
# In reflowed text, a list marker can follow a sentence. Exclude version numbers such as `v. 3.`.
_INLINE_MARK = rf"[.:;](?<! v\.)[ \t]++{_LIST_NUMBER}(?=\s)"
_LINE_START = rf"\n[^\p{{L}}\p{{N}}\n©(]*+(?:{_COPYRIGHT}{_RESERVATION}|{_LIST_MARK})"

# Opening phrases of a license notice, matched after spaces are removed.
_NOTICE = (
    r"\n(?:th(?:is|e)(?:work|file|project|software|code|content|document|text|article)is)?"
    r"(?:licensed|released|distributed|published|available)under(?:thetermsof)?(?:the|a(?=creat))?"
)

# Maximum length of the prefix a span must share with a known text before it is hashed.
_PREFIX_CHARS = 16


def canonicalize_lines(text: Column) -> Column:
    """Lowercase each line, keep only letters and digits, and normalize equivalent wording.

    Copyright lines are blanked and list markers are removed.
    """
    lines = F.concat(F.lit("\n"), F.regexp_replace(F.lower(text), r"\r\n?", "\n"))
    lines = F.regexp_replace(
        F.regexp_replace(lines, _LINE_START, "\n"), _INLINE_MARK, ""
    )
    terms = F.replace(lines, F.lit("&"), F.lit("and"))
    normalized = F.regexp_replace(terms, r"[^a-z\p{L}\p{N}\n]+", "")
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(spelling))
    # The only two-word variant may also be split by a line break.
    normalized = F.replace(
        normalized, F.lit("copyright\nowner"), F.lit("copyright\nholder")
    )
    return F.regexp_replace(normalized, _NOTICE, "\nlicensedunder")


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the canonicalized text, ignoring line breaks."""
    return _digest(canonicalize_lines(text))


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Load the `license_catalog` texts into a DataFrame with `license` and `text` columns."""
    ids, texts = (
        F.split(F.lit("\0".join(column)), "\0") for column in zip(*get_license_texts())
    )
    return spark.range(1).select(
        F.inline(F.arrays_zip(ids.alias("license"), texts.alias("text")))
    )


def read_license_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory with one license per file (e.g. `Apache-2.0.txt`) as `license` and `text`."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.(txt|md)$", "")
    return (
        spark.read.text(path, wholetext=True)
        .select(license_id, "value")
        .toDF("license", "text")
    )


def scan_licenses(
    docs_df: DataFrame,
    catalog: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, full-text `digest`, `is_license_text` flag and sorted `licenses`.

    `catalog` has `license` and `text` columns and defaults to `load_builtin_licenses`.
    `is_license_text` is true when the full text matches a catalog entry. `licenses` also includes
    matches on spans of lines, except those nested in a longer match, such as the sample header in
    a license's appendix. A text listed under several identifiers matches all of them. The prefix
    and length of each catalog text are embedded in the query plan, so `catalog` must be small.

    Null texts are treated as empty and match nothing. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    catalog = (
        load_builtin_licenses(docs_df.sparkSession) if catalog is None else catalog
    )
    terms = F.replace(canonicalize_lines(F.col("text")), F.lit("\n"), F.lit("")).alias(
        "terms"
    )
    catalog = catalog.select("license", terms).dropna().filter(F.col("terms") != "")
    catalog = write_checkpoint(
        catalog, width=F.least(F.min(F.length("terms")), F.lit(_PREFIX_CHARS))
    )
    digests = catalog.rows.groupBy(_digest(F.col("terms")).alias("digest"))
    digests = write_checkpoint(digests.agg(F.collect_set("license").alias("names")))
    prefix_len = catalog.measures["width"]
    catalog_by_prefix = catalog.rows.groupBy(F.substring("terms", 1, prefix_len))
    sizes_by_prefix = dict(
        catalog_by_prefix.agg(F.collect_set(F.octet_length("terms"))).collect()
    )

    canonical = F.explode(
        F.array(canonicalize_lines(text_or_empty(text_column)))
    ).alias("canonical")
    canonical_df = docs_df.select(
        row_key(id_column, text_column).alias("key"), canonical
    )
    lines = F.array_remove(F.split("canonical", "\n"), "")
    candidate_spans = (
        let(lines, lambda arr: _find_candidate_spans(arr, sizes_by_prefix, prefix_len))
        if sizes_by_prefix
        else F.array()
    )
    full_span = _make_span(F.lit(0), F.octet_length("canonical"), F.col("canonical"))
    spans = F.concat(F.array(full_span), candidate_spans)
    spans_df = canonical_df.select(
        "key", F.posexplode(spans).alias("number", "part")
    ).select(
        "key",
        "part.first",
        "part.last",
        (F.col("number") == 0).alias("entire"),
        _digest(F.col("part.text")).alias("digest"),
    )
    is_full_text = F.col("entire")
    is_match = F.col("names").isNotNull()
    joined_df = write_checkpoint(
        spans_df.join(digests.lookup, "digest", "left").filter(is_full_text | is_match)
    ).rows
    span_window = Window.partitionBy("key").orderBy("first", F.desc("last"))
    prev_max_end = F.max("last").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost_df = (
        joined_df.filter(is_match)
        .withColumn("reach", prev_max_end)
        .filter("reach IS NULL OR last > reach")
    )
    licenses_by_key = outermost_df.select(
        "key", F.explode("names").alias("license")
    ).groupBy("key")
    licenses_by_key = write_checkpoint(
        licenses_by_key.agg(F.sort_array(F.collect_set("license")).alias("licenses"))
    ).rows
    result_df = joined_df.filter(is_full_text).join(licenses_by_key, "key", "left")
    return result_df.select(
        F.col("key.id").alias(id_column),
        "digest",
        is_match.alias("is_license_text"),
        F.coalesce("licenses", F.array()).alias("licenses"),
    )


def _find_candidate_spans(
    lines: Column, sizes_by_prefix: dict[str, list[int]], prefix_len: int
) -> Column:
    """Find spans of consecutive lines that match a known text's prefix and byte length.

    `sizes_by_prefix` maps the first `prefix_len` characters of known texts to their byte lengths.
    """
    size_lookup = F.map_from_arrays(
        F.lit(list(sizes_by_prefix)), F.array(*map(F.lit, sizes_by_prefix.values()))
    )

    def find_starts(line_prefixes: Column) -> Column:
        def make_start(_: Column, idx: Column) -> Column:
            prefix = F.substring(
                F.array_join(F.slice(line_prefixes, idx + 1, prefix_len), ""),
                1,
                prefix_len,
            )
            return F.struct((idx + 1).alias("line"), prefix.alias("opening"))

        return F.filter(
            F.transform(line_prefixes, make_start),
            lambda x: x["opening"].isin(list(sizes_by_prefix)),
        )

    def extract_span(start: Column, size: Column) -> Column:
        def add_line(acc: Column, line: Column) -> Column:
            next_acc = F.array(acc[0] + 1, acc[1] + F.octet_length(line))
            return F.when(acc[1] < size, next_acc).otherwise(acc)

        def finish(acc: Column) -> Column:
            text = F.array_join(F.slice(lines, start["line"], acc[0]), "")
            return F.when(
                acc[1] == size,
                _make_span(start["line"], start["line"] + acc[0] - 1, text),
            )

        return F.aggregate(
            F.slice(lines, start["line"], size), F.lit([0, 0]), add_line, finish
        )

    def find_spans_from(start: Column) -> Column:
        spans = F.transform(
            size_lookup[start["opening"]], lambda size: extract_span(start, size)
        )
        return F.filter(spans, lambda span: span.isNotNull())

    line_prefixes = F.transform(lines, lambda line: F.substring(line, 1, prefix_len))
    return F.flatten(F.transform(let(line_prefixes, find_starts), find_spans_from))


def _make_span(first: Column, last: Column, text: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"), text.alias("text"))


def _digest(lines: Column) -> Column:
    return F.sha2(F.replace(lines, F.lit("\n"), F.lit("")), 256)
