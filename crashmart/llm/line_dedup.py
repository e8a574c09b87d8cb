"""Exact and near-duplicate line removal, using only DataFrame operations.

This is a partition-based edit similarity join (Li, Deng, Wang and Feng, VLDB 2011). With up to ``k`` edits allowed,
a line is split into ``k + 1`` segments, so any similar line contains at least one segment unchanged, close to its
original position.

1. Deduplicate identical lines, keeping the first occurrence.
2. Index the segments of all distinct lines by segment number and content.
3. For each line, probe the index with the few substrings that could be a segment of an equal-length or shorter match.
4. Fetch the text of candidate lines only. Split hot keys using the rest of each line's text.
5. Verify the remaining candidate pairs with a banded bit-parallel edit distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    inline,
    isnull,
    least,
    left,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sha2,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from crashmart.llm.documents import KEY, Corpus
from crashmart.llm.edit_distance import (
    encode_fixed_width,
    evaluate_once,
    edit_distance,
    part,
    count_code_points,
)
from crashmart.llm.runtime import write_staging_table
from crashmart.operators.joins import lookup
from crashmart.operators.sizing import SizedTable, materialize
from crashmart.sources.workspace import checkpoint, scratch_folder

_PLACE = (*KEY, "number")

# For keys with more candidate lines than this, bigram sketches prune most pairs before verification.
_FEW_LINES = 8
# Above this many lines, splitting a key replicates each line fewer times than a tile grid would.
_MANY_LINES = 1024
# Keys with up to this many lines are compared in a single tile. The tile count grows linearly with the line count.
_TILE_LINES = 64


def remove_repeated_lines(
    docs: DataFrame,
    *,
    max_edits: int = 2,
    full_length: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that match an earlier line exactly or within ``max_edits`` code point edits.

    Lines are split on line feeds and ordered by document, then by line number. Matching runs against the input,
    so a removed line still causes its own duplicates to be removed. Blank lines are always kept; exact duplicates
    of any other line are removed regardless of length. Short lines are often similar by chance, so if the shorter
    line of a pair has fewer than ``full_length`` code points, the edit limit is scaled proportionally, rounded down.

    The text column is rewritten. ``n_lines`` is the original line count, and ``exact_lines`` and ``near_lines``
    list the zero-based numbers of the removed lines. Null text stays null and, like empty text, counts as one blank
    line. Rows with the same id and text are treated as one document and are not deduplicated against each other.
    Rows with a null id are ordered last.
    """
    if full_length <= max_edits:
        raise ValueError("Lines need more code points than there may be edits")
    corpus = Corpus(docs, id_column, text_column)
    all_lines = split(corpus.text, "\n")

    def is_non_blank(line: Column) -> Column:
        return line.rlike(r"\S")

    # posexplode_outer keeps Spark from splitting each text a second time to check for an empty array.
    lines = corpus.keyed(all_lines.alias("lines")).select(
        *KEY, posexplode_outer("lines").alias("number", "line")
    )
    with scratch_folder(docs.sparkSession) as scratch:
        distinct_lines = write_staging_table(
            _deduplicate_exact_lines(
                lines.filter(is_non_blank(col("line"))), max_edits, full_length
            ),
            scratch,
        )
        candidates = _find_candidate_matches(
            distinct_lines,
            write_staging_table(_build_segment_index(distinct_lines), scratch),
        )
        near_duplicates = _find_near_duplicate_lines(
            write_staging_table(
                _with_line_text(write_staging_table(candidates, scratch), corpus),
                scratch,
            ),
            max_edits,
            full_length,
        )
        line_status = distinct_lines.select(
            *KEY, col("number").alias("first")
        ).unionByName(near_duplicates, allowMissingColumns=True)
        agg_exprs = collect_list("first").alias("first"), collect_set("number").alias(
            "near"
        )
        annotations = checkpoint(
            write_staging_table(line_status.groupBy(*KEY).agg(*agg_exprs), scratch)
        )

    def rewrite_document(doc_lines: Column, annotation: Column) -> Column:
        first_indices, near_indices = (
            coalesce(annotation[name], array()) for name in ("first", "near")
        )
        indices = sequence(lit(0), F.size(doc_lines) - 1)

        def drop_duplicate_lines(exact_indices: Column) -> Column:
            retained_lines = transform(
                array_except(indices, concat(exact_indices, near_indices)),
                lambda i: doc_lines[i],
            )
            return struct(
                when(corpus.has_text, array_join(retained_lines, "\n")).alias(
                    text_column
                ),
                F.size(doc_lines).cast("bigint").alias("n_lines"),
                exact_indices.alias("exact_lines"),
                sort_array(near_indices).alias("near_lines"),
            )

        return evaluate_once(
            F.filter(
                array_except(indices, first_indices),
                lambda i: is_non_blank(doc_lines[i]),
            ),
            drop_duplicate_lines,
        )

    return corpus.annotated(
        annotations,
        lambda annotation: evaluate_once(
            all_lines, lambda doc_lines: rewrite_document(doc_lines, annotation)
        ),
    )


def _allowed_edits(length: Column, max_edits: int, full_length: int) -> Column:
    """Return the maximum edit distance between a line of this length and a match that is at least as long."""
    return floor(least(length, lit(full_length)) * max_edits / full_length).cast("int")


def _deduplicate_exact_lines(
    lines: DataFrame, max_edits: int, full_length: int
) -> DataFrame:
    """Deduplicate on 128 bits of SHA-256, returning each line's first position with its ``edits`` and ``probes``."""
    digest = unhex(left(sha2("line", 256), lit(32)))
    hashed_df = _with_probe_keys(lines, max_edits, full_length).withColumn(
        "digest", digest
    )
    return (
        hashed_df.groupBy("digest")
        .agg(F.min(struct(*_PLACE, "edits", "probes")).alias("first"))
        .select("first.*")
    )


def _with_probe_keys(lines: DataFrame, max_edits: int, full_length: int) -> DataFrame:
    """Add ``probes``: the index keys of a line's own segments, followed by those of the other substrings to look up.

    A line is segmented according to its edit limit, ``edits``. If a match could be short enough to have a lower
    limit, the line also probes for the segments at that limit.
    """
    length = col("length")

    def build_probes(edits: int) -> Column:
        applies = (col("edits") >= edits) & (
            _allowed_edits(length - edits, max_edits, full_length) <= edits
        )
        return when(applies, _build_probe_keys(col("points"), length, edits)).otherwise(
            array()
        )

    empty_keys = array().cast("array<bigint>")
    return (
        lines.withColumn("points", encode_fixed_width(col("line")))
        .withColumn("length", count_code_points(col("points")))
        .withColumn("edits", _allowed_edits(length, max_edits, full_length))
        .withColumn(
            "probes", concat(*map(build_probes, range(max_edits, 0, -1)), empty_keys)
        )
    )


def _build_probe_keys(code_points: Column, length: Column, edits: int) -> Column:
    """Build the probe keys for matches within ``edits`` edits, starting with the line's own segments.

    All segments of a line have the same width, and those of a shorter match are equally wide or one narrower. The
    last segment is aligned with the end of the line and the others with its start. Some segment ``i`` of a match is
    unchanged, with at most ``i`` edits before it and ``edits - i`` after it, so only a few offsets need probing.
    """

    def hash_substrings(
        width: Column, shorter_by: int
    ) -> dict[tuple[int, int], Column]:
        starts = {
            (segment, shift): segment * width + shift
            for segment in range(edits)
            for shift in range(max(-segment, shorter_by + segment - edits), segment + 1)
        } | {(edits, 0): length - width}
        return {
            probe: xxhash64(lit(edits), lit(probe[0]), part(code_points, start, width))
            for probe, start in starts.items()
        }

    width, narrow_width = (
        floor(size / (edits + 1)).cast("int") for size in (length, length - edits)
    )
    wide_keys = hash_substrings(width, shorter_by=0)
    narrow_keys = hash_substrings(narrow_width, shorter_by=1)
    segment_keys = [wide_keys.pop((segment, 0)) for segment in range(edits + 1)]
    shorter_match_keys = when(
        narrow_width < width, array(*narrow_keys.values())
    ).otherwise(array())
    return concat(array(*segment_keys, *wide_keys.values()), shorter_match_keys)


def _build_segment_index(distinct_lines: DataFrame) -> DataFrame:
    """Return one row per segment ``key``, with ``owner`` set to the line's position if only one line has it."""
    segments = distinct_lines.select(
        *_PLACE, explode(F.slice("probes", 1, col("edits") + 1)).alias("key")
    )
    owner = when(count("*") == 1, struct(*(F.max(name).alias(name) for name in _PLACE)))
    return segments.groupBy("key").agg(owner.alias("owner"))


def _find_candidate_matches(distinct_lines: DataFrame, index: DataFrame) -> DataFrame:
    """Collect each document's candidate matches into ``meetings``.

    Each entry holds the line number, the shared key, and whether that key is one of the line's own segments.
    The index has one row per key, so the join does not fan out into pairs and AQE can split a hot key.
    """
    probes = distinct_lines.select(
        *_PLACE, "edits", posexplode("probes").alias("rank", "key")
    )
    hits = probes.join(index, "key").filter(~col("owner").eqNullSafe(struct(*_PLACE)))
    probe_line = struct(*_PLACE, (col("rank") <= col("edits")).alias("is_segment"))
    owner_line = col("owner").withField("is_segment", lit(True))
    members = hits.select("key", inline(array_compact(array(probe_line, owner_line))))
    return members.groupBy(*KEY).agg(
        collect_set(struct("number", "key", "is_segment")).alias("meetings")
    )


def _with_line_text(candidates: DataFrame, corpus: Corpus) -> DataFrame:
    """Return one row per candidate with its ``place`` and line text. Only documents with candidates are re-split."""

    def attach_lines(doc_lines: Column) -> Column:
        return transform(
            "meetings",
            lambda candidate: candidate.withField("line", doc_lines[candidate.number]),
        )

    texts = (
        corpus.keyed(corpus.text.alias("text"))
        .join(candidates.hint("merge"), list(KEY))
        .dropDuplicates(list(KEY))
    )
    members = texts.select(
        *KEY, inline(evaluate_once(split("text", "\n"), attach_lines))
    )
    return members.select(struct(*_PLACE).alias("place"), "line", "key", "is_segment")


def _find_near_duplicate_lines(
    members: DataFrame, max_edits: int, full_length: int
) -> DataFrame:
    """Return the positions of lines that are near duplicates of an earlier line. Positions may repeat.

    The semi join stops at a line's first match. To mitigate skew, the lines of a hot key are spread over a grid of
    tiles, with the later line determining the row and the earlier line the column. Each pair is then compared once
    and no single task handles the whole key.
    """
    frequent_keys = _crowds(members)
    if frequent_keys.metrics["largest"] > _MANY_LINES:
        members = _split_hot_keys(
            members,
            frequent_keys.reduced_to(
                frequent_keys.df.filter(col("crowd") > _MANY_LINES)
            ),
            max_edits,
        )
        frequent_keys = _crowds(members)
    sketched_df = checkpoint(
        lookup(members, frequent_keys, ["key"], "left").withColumns(
            {
                "length": F.length("line"),
                "edits": _allowed_edits(F.length("line"), max_edits, full_length),
                "sketch": when(isnull("crowd"), 0).otherwise(
                    _bigram_parities(col("line"))
                ),
                "ways": coalesce(ceil(sqrt(col("crowd") / _TILE_LINES)), lit(1)),
            }
        )
    )
    salt = pmod(xxhash64("place"), col("ways"))
    all_salts = explode(sequence(lit(0), col("ways") - 1))
    later = sketched_df.select("*", salt.alias("row"), all_salts.alias("column")).alias(
        "later"
    )
    earlier = sketched_df.select(
        "*", all_salts.alias("row"), salt.alias("column")
    ).alias("earlier")
    edits = "least(later.edits, earlier.edits)"
    is_candidate = expr(f"""
        later.key = earlier.key AND later.row = earlier.row AND later.column = earlier.column
        AND bit_count(later.sketch ^ earlier.sketch) <= 4 * {edits}
        AND abs(later.length - earlier.length) <= {edits}
        AND (later.is_segment OR earlier.is_segment) AND earlier.place < later.place
    """)
    is_near_duplicate = edit_distance(
        col("later.line"), col("earlier.line"), max_edits
    ) <= expr(edits)
    return later.join(
        earlier.hint("merge"), is_candidate & is_near_duplicate, "semi"
    ).select("place.*")


def _crowds(members: DataFrame) -> SizedTable:
    """Return keys whose line count (``crowd``) exceeds ``_FEW_LINES``, with the maximum as the ``largest`` metric."""
    key_counts = members.groupBy("key").agg(count("*").alias("crowd"))
    return materialize(
        key_counts.filter(col("crowd") > _FEW_LINES), largest=zeroifnull(F.max("crowd"))
    )


def _split_hot_keys(
    members: DataFrame, hot_keys: SizedTable, max_edits: int
) -> DataFrame:
    """Replace each hot key with several subkeys per line, such that near duplicates always share at least one.

    Code points are assigned to buckets, and each subkey hashes a line's code points in one bucket, in order.
    An edit affects at most two buckets, so one of the ``2 * max_edits + 1`` buckets is identical in both lines.
    """
    num_buckets = 2 * max_edits + 1

    def build_subkeys(code_points: Column) -> Column:
        def hash_bucket(bucket: Column) -> Column:
            return xxhash64(
                "key",
                bucket,
                F.filter(code_points, lambda point: point % num_buckets == bucket),
            )

        return transform(lit(list(range(num_buckets))), hash_bucket)

    code_points = transform(split("line", ""), lambda character: F.ascii(character))
    skewed_df = checkpoint(
        lookup(members, hot_keys, ["key"], "semi").withColumn(
            "key", evaluate_once(code_points, build_subkeys)
        )
    )
    return lookup(members, hot_keys, ["key"], "anti").unionByName(
        skewed_df.withColumn("key", explode("key"))
    )


def _bigram_parities(line: Column) -> Column:
    """Return a 64-bit sketch in which each bit is the parity of the bigram count in one hash bucket.

    An edit removes at most two code point bigrams and adds at most two, so it flips at most four bits.
    """

    def compute_parities(code_points: Column) -> Column:
        def flip_bit(acc: Column, start: Column) -> Column:
            bit = pmod(F.hash(part(code_points, start, 2)), lit(64))
            return acc.bitwiseXOR(
                call_function("shiftleft", lit(1).cast("bigint"), bit)
            )

        return aggregate(
            sequence(lit(0), count_code_points(code_points) - 1),
            lit(0).cast("bigint"),
            flip_bit,
        )

    return evaluate_once(encode_fixed_width(line), compute_parities)
