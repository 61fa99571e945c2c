"""Deduplicate blocks of lines that also appear in an earlier document.

Candidate document pairs are generated from line hashes, and each pair is aligned with patience
diff. A rare line pairs a document with the few earlier documents that contain it. A common line
would generate thousands of pairs, so the shortest blocks that start and that end with it are hashed
instead, and matched only to their first occurrence. Either way, every line of a duplicate block is
compared with an earlier document that has a block covering it. Only hashes are shuffled until the
lines to remove are known.

Long documents are paired and aligned in overlapping sections. This bounds the cost per pair, even
when a footer repeated on millions of pages first occurs in a book-length document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, expr

from farehouse.llm.frames import (
    MaterializeFn,
    select_non_null_texts,
    join_subset_by_id,
    deduplicate_by_id,
    workspace,
)
from farehouse.llm.patience import find_long_blocks
from farehouse.llm.tasks import Batches, Columns, map_batches
from farehouse.operators.aggregate import summarize
from farehouse.sources.scratch import materialize


@dataclass(frozen=True)
class BlockRule:
    """Size thresholds: a duplicate block is removed if it reaches ``lines`` or ``characters``."""

    lines: int = 3
    characters: int = 100

    def __post_init__(self) -> None:
        if self.lines < 1:
            raise ValueError("A block has a line or more.")

    def repeated(
        self, hashes: Sequence[int], sizes: Sequence[int], earlier_hashes: Sequence[int]
    ) -> list[range]:
        """Return the blocks of lines that match an earlier document and meet either threshold."""

        def meets_threshold(block: range) -> bool:
            return (
                len(block) >= self.lines
                or sum(sizes[i] for i in block) >= self.characters
            )

        return find_long_blocks(hashes, earlier_hashes, meets_threshold, self.lines)


def remove_common_blocks(
    docs: DataFrame,
    rule: BlockRule = BlockRule(),
    rare_holders: int = 4,
    section_lines: int = 256,
) -> DataFrame:
    """Remove blocks from ``text`` that also appear in a document with a smaller ``doc_id``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines are ignored when matching and removed only inside a removed block. Alignment uses
    the original texts, so the first document to contain a block keeps every occurrence of it. All
    occurrences in later documents are removed, even if blocks are reordered. Adds or replaces
    ``removed_lines``, the zero-based numbers of the removed lines.

    Null texts stay null. Rows are deduplicated by id, keeping the row with the maximum text. Rows
    with a null id are never matched. Other columns are unchanged, and empty input returns an empty
    result.

    Args:
        rare_holders: Maximum number of occurrences for a line to count as rare. Does not affect
            which non-blank lines are removed.
        section_lines: Number of non-blank lines between section starts. Does not affect which
            non-blank lines are removed.
    """
    if section_lines < 1:
        raise ValueError("A section has a line or more.")
    docs = deduplicate_by_id(docs)
    with workspace() as keep:
        sections = keep(
            _hash_section_lines(
                select_non_null_texts(docs), section_lines, overlap=rule.lines
            )
        )
        blocks = _find_duplicate_blocks(
            keep(_find_candidate_pairs(sections, rule, rare_holders, keep)),
            sections,
            rule,
        )
        line_nums = blocks.distinct().selectExpr(
            "doc_id", "explode(sequence(first, last)) AS number"
        )
        removed = materialize(
            summarize(
                line_nums, ["doc_id"], removed_lines="sort_array(collect_set(number))"
            )
        )
    deduplicated_text = """if(removed_lines IS NULL, text, transform(array(split(text, '\\n')), all ->
        array_join(transform(array_except(sequence(0, size(all) - 1), removed_lines),
                             number -> all[number]), '\\n'))[0])"""
    return join_subset_by_id(docs, removed, keep_others=True).withColumns(
        {
            "text": expr(deduplicated_text),
            "removed_lines": expr("nvl(removed_lines, array())"),
        }
    )


def _hash_section_lines(
    texts: DataFrame, section_lines: int, overlap: int
) -> DataFrame:
    """Return the line ``hashes``, ``sizes`` and ``numbers`` for each document ``section``.

    Blank lines are excluded. Each section extends ``overlap`` lines into the next, so any block of
    that many lines is fully contained in one section.
    """
    lines = """filter(transform(
        transform(split(text, '\\n'), line -> btrim(line, ' \\t\\r')),
        (line, number) -> struct(xxhash64(line) AS hash, length(line) AS size, number AS number)),
        line -> line.size > 0)"""
    starts = f"sequence(1, greatest(size(lines) - {overlap:d}, 1), {section_lines:d})"
    sections = f"transform({starts}, start -> slice(lines, start, {section_lines + overlap:d}))"
    fields = "own.hash AS hashes", "own.size AS sizes", "own.number AS numbers"
    return (
        texts.selectExpr("doc_id", f"{lines} AS lines")
        .selectExpr("doc_id", f"posexplode({sections}) AS (section, own)")
        .selectExpr("doc_id", "section", *fields)
    )


def _shortest_block_hash(rule: BlockRule, start: str, room: str) -> str:
    """Build a SQL expression that hashes the shortest block satisfying ``rule``.

    ``start`` is the SQL for the one-based start position of a block of ``n`` lines. The result is
    null if no block of at most ``room`` lines qualifies.
    """
    meets_threshold = f"""n -> n = {rule.lines:d} OR
        aggregate(slice(sizes, {start}, n), 0, (a, b) -> a + b) >= {rule.characters:d}"""
    lengths = f"filter(sequence(1, least({rule.lines:d}, {room})), {meets_threshold})"
    return f"get(transform(slice({lengths}, 1, 1), n -> xxhash64(slice(hashes, {start}, n))), 0)"


def _find_candidate_pairs(
    sections: DataFrame, rule: BlockRule, rare_holders: int, keep: MaterializeFn
) -> DataFrame:
    """Return section pairs to align: ``(doc_id, section)`` and ``(earlier, their_section)``."""
    forward_hash = _shortest_block_hash(rule, start="i + 1", room="size(hashes) - i")
    backward_hash = _shortest_block_hash(rule, start="i + 2 - n", room="i + 1")
    block_hashes = (
        f"array_distinct(array_compact(array({forward_hash}, {backward_hash})))"
    )
    line_struct = f"struct(hash AS hash, {block_hashes} AS blocks)"
    key_cols = ("doc_id", "section")
    source = "struct(doc_id AS earlier, section AS their_section)"
    lines = sections.selectExpr(
        *key_cols, f"inline(transform(hashes, (hash, i) -> {line_struct}))"
    )
    counts = summarize(lines, ["hash"], holders="count(*)").where("holders > 1")
    repeated = keep(lines.where("size(blocks) > 0").join(keep(counts), "hash"))
    is_rare = col("holders") <= rare_holders

    lookback = (
        Window.partitionBy("hash").orderBy("doc_id").rowsBetween(-rare_holders, -1)
    )
    rare = repeated.where(is_rare).withColumn(
        "others", collect_list(expr(source)).over(lookback)
    )
    pairs_by_line = keep(rare.selectExpr(*key_cols, "inline(others)"))

    common = repeated.where(~is_rare).selectExpr(*key_cols, "explode(blocks) AS block")
    first_occurrences = keep(summarize(common, ["block"], holder=f"min({source})"))
    pairs_by_block = common.join(first_occurrences, "block").select(
        *key_cols, "holder.*"
    )
    return pairs_by_line.union(pairs_by_block).where("earlier < doc_id").distinct()


def _find_duplicate_blocks(
    candidates: DataFrame, sections: DataFrame, rule: BlockRule
) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each block to remove."""

    def align_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            duplicates = []
            for row in zip(*batch.columns):
                doc_id, hashes, sizes, line_nums, earlier_hashes = (
                    value.as_py() for value in row
                )
                for block in rule.repeated(hashes, sizes, earlier_hashes):
                    duplicates.append(
                        (doc_id, line_nums[block[0]], line_nums[block[-1]])
                    )
            if duplicates:
                yield list(zip(*duplicates))

    join_keys = ["earlier", "their_section"]
    earlier_sections = sections.select("doc_id", "section", "hashes").toDF(
        *join_keys, "theirs"
    )
    pairs = candidates.join(earlier_sections, join_keys).join(
        sections, ["doc_id", "section"]
    )
    rows = pairs.select("doc_id", "hashes", "sizes", "numbers", "theirs")
    return map_batches(rows, align_pairs, "doc_id long, first int, last int")
