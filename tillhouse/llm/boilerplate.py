"""Remove boilerplate lines shared by many sites, such as notices, menus and licence lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import DOCUMENT_KEY, join_document_result, select_keyed_texts
from tillhouse.llm.expressions import bind
from tillhouse.llm.minhash import group_page_versions
from tillhouse.operators.columns import column
from tillhouse.operators.joins import key_join
from tillhouse.operators.skew import find_hot_keys, materialize_key_counts
from tillhouse.storage.scratch import materialize

MIN_SITES = 10
SKETCH_BITS = 10

# Estimates within this many standard errors (plus one site) of the threshold are counted exactly.
_SKETCH_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    count_as: str | None = "n_removed_lines",
) -> DataFrame:
    """Remove lines from `text` that occur in at least `min_sites` distinct values of `site`.

    All rows are preserved, even if their text becomes empty, and the `count_as` column holds the
    number of lines removed. Lines are split on line feeds and compared by 64-bit hash after
    trimming spaces, tabs and carriage returns. Blank lines are never removed, and retained lines
    are unchanged.

    A line counts once per site, regardless of how often it occurs there. Exact and near duplicates
    of a page together count as one site, so mirrored content is not treated as boilerplate. If a
    page would still lose most of its words, it keeps the lines that no page with a lower id has.

    Null sites are not counted, but their documents are still cleaned. A null text stays null. Null
    ids sort last, and rows with the same id tie.
    """
    lines = materialize(line_occurrences(docs, site))
    line_sites = materialize(
        select_site_per_page_line(lines, group_page_versions(docs))
    )
    boilerplate, _ = find_boilerplate_lines(line_sites, min_sites, sketch_bits)
    # Detect skew on `lines`: a heavily duplicated page has many rows there but few in `line_sites`.
    hot_keys = find_hot_keys(lines, "line_hash")
    matched_lines = materialize(
        key_join(lines, boilerplate, "line_hash", "left_semi", hot_keys)
    )
    first_docs = materialize(
        matched_lines.groupBy("line_hash").agg(F.min("doc_id").alias("owner"))
    )
    is_first_doc = col("owner").eqNullSafe(col("doc_id"))
    line_numbers = struct(
        collect_set("line_no").alias("widespread"),
        collect_set(when(~is_first_doc, col("line_no"))).alias("seen_before"),
    )
    with_first_doc = key_join(matched_lines, first_docs, "line_hash", "inner", hot_keys)
    annotated, result_col = join_document_result(
        docs, materialize(with_first_doc.groupBy(*DOCUMENT_KEY).agg(line_numbers))
    )

    boilerplate_nos = col(result_col)["widespread"]
    seen_before = col(result_col)["seen_before"]
    has_first_occurrence = isnotnull(result_col) & (
        array_size(seen_before) < array_size(boilerplate_nos)
    )
    loses_most_words = 2 * _count_words(_remove_lines(boilerplate_nos)) < _count_words(
        col("text")
    )
    annotated = annotated.withColumn(
        result_col,
        when(has_first_occurrence & loses_most_words, seen_before).otherwise(
            boilerplate_nos
        ),
    )

    cleaned_text = _remove_lines(col(result_col))
    output_cols = {
        "text": when(isnull(result_col), col("text")).otherwise(cleaned_text)
    }
    if count_as:
        output_cols[count_as] = coalesce(array_size(result_col), lit(0)).cast("long")
    return annotated.withColumns(output_cols).drop(result_col)


def line_occurrences(docs: DataFrame, site: str) -> DataFrame:
    """Return the document key, `site`, `line_no` and `line_hash` of every non-blank line."""
    lines = select_keyed_texts(docs, column(site).alias("site")).select(
        *DOCUMENT_KEY, "site", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed = btrim("line", lit(" \t\r"))
    return (
        lines.filter(trimmed != "")
        .withColumn("line_hash", xxhash64(trimmed))
        .drop("line")
    )


def select_site_per_page_line(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Select one non-null `site` per `line_hash` and page, preferring the lowest `doc_id`."""
    with_site = lines.filter(isnotnull("site"))
    with_page = key_join(
        with_site,
        materialize(versions),
        "text_key",
        hot=find_hot_keys(with_site, "text_key"),
    )
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "site"))
    grouped = with_page.groupBy("line_hash", coalesce("page", "text_key"))
    return grouped.agg(first_doc["site"].alias("site")).select("line_hash", "site")


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> tuple[DataFrame, list]:
    """Return the `line_hash` of each line on at least `min_sites` sites, and the input's hot keys.

    Each task builds a HyperLogLog sketch of sites per line, with at most 2 ** `sketch_bits`
    registers, and the aggregation merges them. Exact distinct counts are computed only for lines
    whose estimate is near the threshold, where site cardinality is low.
    """
    site_hash = when(isnotnull("site"), xxhash64("site"))
    line_stats = lines.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg(site_hash, sketch_bits)).alias("estimate"),
        count("*").alias("n_rows"),
    )
    line_stats, hot_keys = materialize_key_counts(
        line_stats.filter(col("n_rows") >= min_sites), "line_hash", "n_rows"
    )

    margin = 1 + _SKETCH_MARGIN_STD_ERRORS * min_sites * 1.04 / 2 ** (sketch_bits / 2)
    excess = col("estimate") - min_sites
    borderline = key_join(
        lines,
        line_stats.filter(F.abs(excess) <= margin),
        "line_hash",
        "left_semi",
        hot_keys,
    )
    exact_counts = borderline.groupBy("line_hash").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(col("n_sites") >= min_sites).select("line_hash")
    return (
        materialize(
            line_stats.filter(excess > margin).select("line_hash").union(confirmed)
        ),
        hot_keys,
    )


def _remove_lines(line_nos: Column) -> Column:
    def join_remaining(all_lines: Column) -> Column:
        remaining_nos = array_except(sequence(lit(0), size(all_lines) - 1), line_nos)
        return array_join(
            transform(remaining_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    return bind(split("text", "\n"), join_remaining)


def _count_words(text: Column) -> Column:
    return regexp_count(text, lit(r"\S+"))
