"""Near-duplicate line removal using a partition-based edit distance join.

If a line is split into ``edits + 1`` segments, at least one is left unchanged by the edits.
Segments are indexed by segment number and line length, and each line probes the index with only
the substrings where an unchanged segment could appear (Li et al., 2011). Candidate pairs are
verified with banded bit-parallel edit distance.

Only built-in Spark functions are used. Exact duplicates are merged first, and candidate pairs are
never shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    bit_count,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    encode,
    exists,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wardtally.llm.buckets import TILE_KEYS, assign_tiles, with_bucket_leaders
from wardtally.llm.edit_distance import characters, within_edit_distance
from wardtally.llm.frames import (
    ScratchStore,
    join_lookup,
    broadcast_if_small,
    num_chunks,
    scratch_space,
    doc_id_sort_key,
    store,
    unique_column_name,
)

_PADDING = " \t\r\x0b\x0c"


def deduplicate_lines(
    documents: DataFrame, *, edits: int = 2, min_length: int = 20, block_rows: int = 128
) -> DataFrame:
    """Remove lines from ``text`` that are within ``edits`` edits of an earlier line in the corpus.

    Lines are split on line feeds, ordered by ``doc_id`` and then position, and compared by code
    point after trimming ASCII whitespace. An earlier line counts as a match even if it is removed
    itself. If the longer line of a pair is shorter than ``min_length``, the edit limit scales down
    with its length: by default to one for 10 to 19 characters, and to zero below that. Blank lines
    are always kept; ``lines_kept`` and ``lines_removed`` count non-blank lines only. Each task
    compares two blocks of about ``block_rows`` lines at a time.

    A null text stays null. A null ``doc_id`` sorts last. Different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    """
    if min_length <= edits:
        raise ValueError("min_length must exceed edits")
    doc_keys = {"seniority": doc_id_sort_key(), "version": xxhash64("text")}
    with scratch_space(documents.sparkSession) as scratch:
        lines = scratch.store(_distinct_lines(documents, doc_keys))
        candidates = _find_candidates(lines, edits, min_length, scratch)
        duplicates = scratch.store(
            _find_near_duplicate_lines(
                candidates, edits, min_length, block_rows, scratch
            )
        )
        retained_by_doc = store(
            lines.join(broadcast_if_small(duplicates, 32), "node", "anti")
            .groupBy(*(col("place")[key].alias(key) for key in doc_keys))
            .agg(collect_list("place.number").alias("numbers"))
        )

    lookup_col, lines_col, blanks_col = (
        unique_column_name(documents, x) for x in ("survivors", "lines", "blanks")
    )
    retained_indices = coalesce(col(lookup_col)["numbers"], array().cast("array<int>"))
    blank_indices = transform(
        lines_col, lambda line, index: when(_trim(line) == "", index)
    )
    output_lines = transform(
        sort_array(concat(retained_indices, blanks_col)),
        lambda index: col(lines_col)[index],
    )
    return (
        join_lookup(documents, retained_by_doc, lookup_col, **doc_keys)
        # Unlike a plain column, generator output is never inlined into the lambda that indexes it.
        .withColumn(lines_col, explode(array(split("text", "\n"))))
        .withColumn(blanks_col, array_compact(blank_indices))
        .withColumn("lines_kept", size(retained_indices))
        .withColumn(
            "lines_removed",
            zeroifnull(
                array_size(lines_col) - array_size(blanks_col) - size(retained_indices)
            ),
        )
        .withColumn("text", array_join(output_lines, "\n"))
        .drop(lookup_col, lines_col, blanks_col)
    )


def segment_entries(lines: DataFrame, edits: int) -> DataFrame:
    """Return a ``node``, ``bucket`` row for each segment (``is_indexed``) and probe of a line."""
    num_segments = edits + 1
    # Each entry probes for a segment of a line ``less`` characters shorter, at an offset of ``by``.
    # Offsets are bounded because some unchanged segment has no more edits than segments on each side.
    entries = [
        struct(
            lit(length_diff).alias("less"),
            lit(segment).alias("segment"),
            lit(shift).alias("by"),
        )
        for length_diff in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= edits - segment
    ]
    length = col("length") - col("less")
    segment = col("segment")
    start, stop = (
        (length.cast("long") * x / num_segments).cast("int")
        for x in (segment, segment + 1)
    )
    # UTF-32 is fixed-width, so a substring is located by byte offset without scanning the line.
    segment_bytes = substring("wide", 4 * (start + col("by")) + 1, 4 * (stop - start))
    return (
        lines.select("node", "length", encode("line", "UTF-32").alias("wide"))
        .select("*", inline(array(*entries)))
        .select(
            "node",
            xxhash64(length, segment, segment_bytes).alias("bucket"),
            ((col("less") == 0) & (col("by") == 0)).alias("is_indexed"),
        )
    )


def _trim(line: Column) -> Column:
    return btrim(line, lit(_PADDING))


def _distinct_lines(documents: DataFrame, doc_keys: dict[str, Column]) -> DataFrame:
    """Return one ``node`` per distinct non-blank ``line``, with its first position as ``place``."""
    exploded_lines = posexplode(transform(split("text", "\n"), _trim)).alias(
        "number", "line"
    )
    return (
        documents.select("text", *(value.alias(key) for key, value in doc_keys.items()))
        .select(*doc_keys, exploded_lines)
        .filter(col("line") != "")
        .groupBy("line")
        .agg(F.min(struct(*doc_keys, "number")).alias("place"))
        .withColumns(
            {"node": monotonically_increasing_id(), "length": F.length("line")}
        )
    )


def _entries_by_edit_limit(lines: DataFrame, edits: int, min_length: int) -> DataFrame:
    """Build index entries per edit limit, for lines with that limit and their possible matches."""
    length = col("length")
    entries_per_limit = [
        segment_entries(lines.filter(length >= min_length - edits), edits)
    ]
    for limit in range(1, edits):
        start, stop = (num_chunks(min_length * x, edits) for x in (limit, limit + 1))
        entries_per_limit.append(
            segment_entries(
                lines.filter(length.between(start - limit, stop - 1)), limit
            )
        )
    return reduce(DataFrame.union, entries_per_limit)


def _find_candidates(
    lines: DataFrame, edits: int, min_length: int, scratch: ScratchStore
) -> DataFrame:
    """Return the lines that collide in the index, with their shared ``buckets`` and two signatures.

    With the alphabet partitioned into 2 * edits + 1 classes, near duplicates have an identical
    subsequence for at least one class; ``strands`` holds a hash of each subsequence. Each character
    bigram flips one bit of ``parity``, so a single edit changes at most four of its bits.
    """
    entries = _entries_by_edit_limit(lines, edits, min_length)
    shared_buckets = scratch.store(
        entries.groupBy("bucket")
        .agg((F.max("is_indexed") & (F.min("node") < F.max("node"))).alias("is_hit"))
        .filter("is_hit")
        .select("bucket")
    )
    buckets_by_node = scratch.store(
        entries.join(broadcast_if_small(shared_buckets, 32), "bucket")
        .groupBy("node")
        .agg(collect_set("bucket").alias("buckets"))
    )
    num_classes, codes = 2 * edits + 1, col("codes")
    subsequence_hashes = transform(
        sequence(lit(0), lit(num_classes - 1)),
        lambda class_id: xxhash64(
            class_id, F.filter(codes, lambda code: code % num_classes == class_id)
        ),
    )
    bigram_hashes = zip_with(
        codes, F.slice(codes, 2, size(codes)), lambda a, b: F.hash(a, b)
    )
    one = lit(1).cast("long")
    parity = aggregate(
        bigram_hashes,
        one,
        lambda acc, bigram_hash: acc.bitwiseXOR(
            call_function("shiftleft", one, bigram_hash)
        ),
    )
    return scratch.store(
        lines.join(
            broadcast_if_small(buckets_by_node, 64 + 8 * size("buckets")), "node"
        )
        .withColumn("codes", transform(characters(col("line")), F.ascii))
        .withColumns({"strands": subsequence_hashes, "parity": parity})
        .select(
            "node",
            "buckets",
            "strands",
            struct("place", "parity", "line").alias("entry"),
        )
    )


def _find_near_duplicate_lines(
    candidates: DataFrame,
    edits: int,
    min_length: int,
    block_rows: int,
    scratch: ScratchStore,
) -> DataFrame:
    """Return each ``node`` that is within the edit limit of an earlier line.

    Subsequence hashes split up large buckets of lines that only share a template. Each line is
    compared with the earliest line in its group first, and with the rest only if that is no match.
    """
    entries = (
        candidates.select("node", "strands", explode("buckets").alias("coarse"))
        .withColumn("strand", explode("strands"))
        .select("node", xxhash64("coarse", "strand").alias("bucket"))
    )
    node_groups = with_bucket_leaders(entries, scratch).select(
        "node", col("leader").alias("group")
    )
    members = scratch.store(
        node_groups.distinct().join(candidates.select("node", "entry"), "node")
    )
    entry = col("entry")
    node = col("node")
    num_blocks = ceil(col("members") / block_rows)

    def is_duplicate_of(other: Column) -> Column:
        passes_parity_filter = (
            bit_count(entry["parity"].bitwiseXOR(other["parity"])) <= 4 * edits
        )
        max_length = greatest(F.length(entry["line"]), F.length(other["line"])).cast(
            "long"
        )
        is_within_limit = within_edit_distance(
            entry["line"], other["line"], edits, max_length * edits / min_length
        )
        return (
            (other["place"] < entry["place"]) & passes_parity_filter & is_within_limit
        )

    groups = members.groupBy("group").agg(
        count("*").alias("members"), F.min(entry).alias("head")
    )
    groups = scratch.lookup(groups, 160 + octet_length("head.line"))
    first_pass = scratch.store(
        members.join(groups, "group")
        .withColumn("repeats", is_duplicate_of(col("head")))
        .drop("head")
    )
    first_pass_duplicates = first_pass.filter("repeats").select("node")
    large_groups = first_pass.filter("members > 2")
    probe_side = large_groups.join(first_pass_duplicates, "node", "anti").select(
        "group",
        "node",
        "entry",
        inline(assign_tiles(node, True, num_blocks, num_blocks)),
    )
    build_side = (
        large_groups.select(
            "group", "entry", inline(assign_tiles(node, False, num_blocks, num_blocks))
        )
        .groupBy(*TILE_KEYS)
        .agg(collect_list("entry").alias("others"))
    )
    second_pass_duplicates = (
        probe_side.join(build_side, TILE_KEYS)
        .filter(exists("others", is_duplicate_of))
        .select("node")
    )
    return first_pass_duplicates.union(second_pass_duplicates).distinct()
