"""Records of one XML file that is too large for a single task.

Spark reads the file in blocks and cuts it behind the end tag of a record.  A cut may still lie
inside a comment, a CDATA section or another element.  So a first pass finds, for every
block, how it would leave off for each way in which it could begin; put one after another,
these few facts tell where every block really begins.

A second pass parses the blocks with a strict XML parser.  One that begins between two
records is parsed where it was read, behind the start of the root element.  Blocks that begin
elsewhere are parsed together with the ones before, in order, as one stream.  Together the
parsers see the whole file, so it fails the job if it is not well-formed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..config import materialize
from ..functions.shipping import ship_by_value
from .xml import MalformedDocumentError, Records

ship_by_value(__name__)

# What text can be part of, and how each but content ends.
CONTENT = "content"
ENDS = {"comment": "-->", "cdata": "]]>", "instruction": "?>"}
BEGINNINGS = [CONTENT, *ENDS]
_OPENED = {"<!--": "comment", "<![CDATA[": "cdata", "<?": "instruction"}
# Markup that opens one of these, a document type declaration, or a tag; '>' may stand in quotes.
_MARKUP = re.compile(r"""<!--|<!\[CDATA\[|<\?|<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>|<(?:[^>"'!?]|"[^"]*"|'[^']*')+>""", re.DOTALL)
OUT_ROWS = 4096


def follow(text: str, kind: str, depth: int) -> tuple[str, int]:
    """What a text leaves open that begins inside ``kind``, ``depth`` elements deep."""
    at = 0
    while True:
        if kind != CONTENT:
            at = text.find(ENDS[kind], at)
            if at < 0:
                return kind, depth
            at, kind = at + len(ENDS[kind]), CONTENT
        found = _MARKUP.search(text, at)
        if not found:
            return kind, depth
        markup, at = found[0], found.end()
        if markup in _OPENED:
            kind = _OPENED[markup]
        elif markup.startswith("</"):
            depth -= 1
        elif not markup.endswith("/>") and not markup.startswith("<!"):
            depth += 1


def with_end_tags(pieces: Iterator[tuple], end_tag: str, last_block: int) -> Iterator[tuple]:
    """(segment, text) of each piece with the end tag at which it was cut off; the file's last
    piece had none."""
    before = None
    for segment, block, text in pieces:
        if before:
            yield before[0], before[2] + end_tag
        before = segment, block, text
    if before:
        yield before[0], before[2] + (end_tag if before[1] != last_block else "")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def block_ends(pieces: DataFrame, end_tag: str) -> dict[int, dict[str, tuple[str, int]]]:
    """Per block and beginning, what the block leaves open and how many elements deeper it ends."""

    def scan(batches):
        states, current, done = {}, None, []
        for block, text in rows_of(batches):
            if block != current:
                done += [(current, b, *s) for b, s in states.items()]
                current, states = block, {b: (b, 0) for b in BEGINNINGS}
            # Beginnings that have come to the same state go on alike, at their own depths.
            ahead = {kind: follow(text + end_tag, kind, 0) for kind in {kind for kind, _ in states.values()}}
            states = {b: (ahead[kind][0], depth + ahead[kind][1]) for b, (kind, depth) in states.items()}
        done += [(current, b, *s) for b, s in states.items()]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)],
                                             names=["block", "beginning", "kind", "depth"])

    found = pieces.mapInArrow(scan, "block long, beginning string, kind string, depth long")
    ends: dict[int, dict] = {}
    for r in found.collect():  # a few rows per block
        ends.setdefault(r.block, {})[r.beginning] = r.kind, r.depth
    return ends


def segments_of(ends: dict[int, dict]) -> dict[int, int]:
    """Each block's segment: the last block up to it that begins between two records."""
    segments, kind, depth = {}, CONTENT, 0
    for block in sorted(ends):
        segment = block if not segments or (kind, depth) == (CONTENT, 1) else segment
        segments[block] = segment
        kind, deeper = ends[block][kind]
        depth += deeper
    return segments


def root_start(text: str) -> tuple[str, str]:
    """A file's text up to the start of its root element, and the root's name."""
    kind, at = CONTENT, 0
    while found := _MARKUP.search(text, at):
        kind, at = _OPENED.get(found[0], CONTENT), found.end()
        if kind != CONTENT:
            at = text.find(ENDS[kind], at) + len(ENDS[kind])
        elif not found[0].startswith("<!"):
            return text[:at], re.match(r"<([^\s/>]*)", found[0])[1]
    raise MalformedDocumentError("the file has no root element")


def read_large_xml(spark: SparkSession, path: str, record: str, fields: list[tuple[str, str]]) -> DataFrame:
    """One row per element child of the root of the XML file at ``path`` (UTF-8).

    ``record`` names the usual child, behind which the file is cut.  Each of ``fields``, an element and
    its output column, is the text of the first such element in the child, null if there is
    none.  ``src_pos`` is the child's position in the file.
    """
    end_tag = f"</{record}>"
    pieces = (spark.read.option("lineSep", end_tag).text(path)
              .select(F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text")))
    ends = block_ends(pieces, end_tag)
    if not ends:
        raise MalformedDocumentError(f"{path} is empty")
    segments, last = segments_of(ends), max(ends)
    head, root = root_start(pieces.where(F.col("block") == min(ends)).first().text + end_tag)
    names = [element for element, _ in fields]

    def parse(batches):
        def rows(segment, records, first):
            return [(segment, first + i, *r.values()) for i, r in enumerate(records)]

        def batch(out):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if i < 2 else pa.string()) for i, c in enumerate(zip(*out))],
                names=["segment", "n", *(column for _, column in fields)])

        def close():
            if segments[last] != current:  # the end of the root lies in the last segment
                records.parser.Parse(f"</{root}>", False)
            records.parser.Parse("", True)
            return rows(current, records.finished(), count)

        current, out, count = None, [], 0
        for segment, text in with_end_tags(rows_of(batches), end_tag, last):
            if segment != current:
                if current is not None:
                    out += close()
                current, records, count = segment, Records(names), 0
                if segment != min(segments):
                    records.parser.Parse(head, False)
            records.parser.Parse(text, False)
            if len(records.rows) > 1:
                done = records.finished()
                out += rows(current, done, count)
                count += len(done)
            if len(out) >= OUT_ROWS:
                yield batch(out)
                out = []
        if current is not None:
            out += close()
        if out:
            yield batch(out)

    schema = "segment long, n long, " + ", ".join(f"`{column}` string" for _, column in fields)
    blocks = Counter(segments.values())
    joined = [b for b in segments if blocks[segments[b]] > 1]
    alone = pieces.select(F.col("block").alias("segment"), "block", "text")
    found = alone.where(~F.col("block").isin(joined)).mapInArrow(parse, schema)
    if joined:
        segment = F.create_map(*[F.lit(x) for b in joined for x in (b, segments[b])])[F.col("block")]
        streams = (alone.where(F.col("block").isin(joined)).withColumn("segment", segment)
                   .withColumn("place", F.monotonically_increasing_id())
                   .repartition("segment").sortWithinPartitions("segment", "block", "place").drop("place"))
        found = found.unionAll(streams.mapInArrow(parse, schema))
    try:
        found = materialize(found)
    except PySparkException as error:
        if "ExpatError" in str(error):
            raise MalformedDocumentError(f"{path} is not well-formed XML") from error
        raise
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)  # one row per segment
    sizes = found.groupBy("segment").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select("segment", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return found.join(F.broadcast(offsets), "segment").select(
        (F.col("before") + F.col("n") + 1).alias("src_pos"), *(column for _, column in fields))
