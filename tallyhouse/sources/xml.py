"""XML documents stored one per row (file name, arrival time, text).

Records are shredded with Spark's built-in XML reader (``from_xml``) under an
explicit schema: each child field is read as ``array<string>`` and element 0
is taken, because a record's *first* child of a name counts and Spark would
otherwise keep the last one.  ``ignoreSurroundingSpaces=false`` keeps values
untrimmed.  One document is one row, so documents are parsed in parallel
across tasks; a single document is never split.

Strict XML 1.0 well-formedness (one root, every tag closed and nested, valid
entity and attribute syntax) is checked by the standard library's expat
parser in an Arrow-batched Pandas UDF, since ``from_xml`` accepts some
malformed text, such as content after the root element.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
import xml.parsers.expat
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.functions import pandas_udf

from ..functions.parsing import matches_glob
from ..functions.shipping import ship_by_value

TXN_PATTERN = "sales_txn_*.xml"
ROSTER_PATTERN = "rep_roster*.xml"

_A = T.ArrayType(T.StringType())
# XML child element names of a sale record, and the output column each becomes.
TXN_CHILDREN = [("date", "date"), ("cust", "cust"), ("prod", "prod"), ("qty", "qty"),
                ("amount", "amount"), ("country", "country"), ("repID", "rep_id")]
ROSTER_CHILDREN = ["firstName", "lastName", "territory"]

_READ_OPTIONS = {"mode": "FAILFAST", "ignoreSurroundingSpaces": "false"}

ship_by_value(__name__)


class MalformedDocumentError(ValueError):
    """A document that a load must read is not well-formed XML."""


def _is_well_formed(text: str | None) -> bool:
    if text is None:
        return False
    parser = xml.parsers.expat.ParserCreate()
    try:
        parser.Parse(text, True)
    except xml.parsers.expat.ExpatError:
        return False
    return True


@pandas_udf(T.BooleanType())
def well_formed(content: pd.Series) -> pd.Series:
    """True when the text is a well-formed XML 1.0 document."""
    return content.map(_is_well_formed)


def deal_documents(docs: DataFrame) -> DataFrame:
    """Documents dealt out by name: parsing them costs far more than moving them,
    and a table may hold many in one block."""
    return docs.repartition("file_name")


def select_documents(docs: DataFrame, pattern: str) -> DataFrame:
    """Documents whose whole file name matches the glob (case-sensitive)."""
    return deal_documents(docs.where(matches_glob("file_name", pattern)))


def _other_children(record: str) -> Column:
    """Whether the root of a document has element children of another name than ``record``."""
    return F.xpath_boolean("content", F.lit(f"/*/*[name() != '{record}']"))


def require_well_formed(docs: DataFrame, what: str, record: str = "txn") -> int:
    """Fail before anything is written when a document is not well-formed XML.  Returns the
    number of documents whose root also has children other than ``record``.

    Every document is parsed by Spark's strict XML parser (an XPath test,
    which raises on the first malformed document), so the check stays in the
    JVM.  Only when it fails are the bad documents named, with the expat
    check; at most a small sample of names reaches the driver.
    """
    # The parser gives null for a null or empty text.
    other = _other_children(record)
    failure = None
    try:
        blank, others = docs.select(F.count_if(other.isNull()), F.count_if(other)).first()
        if not blank:
            return others
    except Exception as error:
        failure = error
    bad = docs.where(~well_formed("content")).select("file_name")
    count = bad.count()
    if not count:  # something else went wrong
        raise failure
    names = ", ".join(sorted(str(r.file_name) for r in bad.limit(20).collect()))
    raise MalformedDocumentError(f"{what}: {count} not well-formed XML, such as: {names}")


class Records:
    """A strict parser that gives one row per child of the root: its attributes and the first
    text of each field."""

    def __init__(self, fields: list[str], attributes: list[str] = ()):
        self.fields, self.attributes, self.rows, self.depth, self.field = fields, attributes, [], 0, None
        self.parser = xml.parsers.expat.ParserCreate("utf-8")
        self.parser.buffer_text = True
        self.parser.StartElementHandler = self.start
        self.parser.EndElementHandler = self.end
        self.parser.CharacterDataHandler = self.text

    def start(self, name, attributes):
        self.depth += 1
        if self.depth == 2:
            self.rows.append({a: attributes.get(a) for a in self.attributes} | dict.fromkeys(self.fields))
        elif self.depth == 3 and name in self.fields and self.rows[-1][name] is None:
            self.field, self.rows[-1][name] = name, ""

    def end(self, name):
        self.depth -= 1
        if self.depth == 2:
            self.field = None

    def text(self, data):
        if self.field:
            self.rows[-1][self.field] += data

    def finished(self) -> list[dict]:
        """Rows of the records that have ended."""
        whole = len(self.rows) - (self.depth > 1)
        done, self.rows = self.rows[:whole], self.rows[whole:]
        return done


def _children_schema(row_tag: str, children: list[str], attributes: list[str] = ()):
    fields = [T.StructField("_" + a, T.StringType()) for a in attributes]
    fields += [T.StructField(c, _A) for c in children]
    return T.StructType([T.StructField(row_tag, T.ArrayType(T.StructType(fields)))])


def shred_records(docs: DataFrame, row_tag: str, children: list[tuple[str, str]],
                  attributes: list[str] = (), keep: list[str] = ("file_name", "modified_at")
                  ) -> DataFrame:
    """One row per ``row_tag`` child of each document root, in document order.

    Output: the ``keep`` columns, ``pos`` (1-based position in the document),
    each attribute as a string column and each child as the text of its first
    element of that name (null when absent).
    """
    schema = _children_schema(row_tag, [c for c, _ in children], attributes)
    parsed = docs.select(*keep, F.from_xml("content", schema, _READ_OPTIONS).alias("_doc"))
    exploded = parsed.select(*keep, F.posexplode(f"_doc.{row_tag}").alias("_p", "_r"))
    cols = [F.col(k) for k in keep] + [(F.col("_p") + 1).cast("long").alias("pos")]
    cols += [F.col(f"_r._{a}").alias(a) for a in attributes]
    cols += [F.get(F.col(f"_r.{c}"), 0).alias(out) for c, out in children]
    return exploded.select(*cols)


def every_child(docs: DataFrame, record: str, children: list[tuple[str, str]], attributes: list[str] = (),
                others: int = 0) -> DataFrame:
    """``shred_records`` for all element children of each root, whatever their names.

    Spark's parser finds elements by name, so it cannot place them among others.  ``others``
    is the number of documents that have any (see ``require_well_formed``); only those
    are parsed in Python.
    """
    if not others:
        return shred_records(docs, record, children, attributes)
    fields = [f for f, _ in children]
    row = T.StructType([T.StructField(c, T.StringType()) for c in [*attributes, *fields]])

    @pandas_udf(T.ArrayType(row))
    def parse(content: pd.Series) -> pd.Series:
        def rows(text: str) -> list[dict]:
            found = Records(fields, attributes)
            found.parser.Parse(text, True)
            return found.finished()
        return content.map(rows)

    mixed = docs.where(_other_children(record)).select(
        "file_name", "modified_at", F.posexplode(parse("content")).alias("_p", "_r"))
    plain = shred_records(docs.where(~_other_children(record)), record, children, attributes)
    return plain.unionAll(mixed.select(
        "file_name", "modified_at", (F.col("_p") + 1).cast("long").alias("pos"),
        *[F.col(f"_r.{a}").alias(a) for a in attributes], *[F.col(f"_r.{c}").alias(out) for c, out in children]))


def scan_transaction_documents(txn_xml: DataFrame, pattern: str = TXN_PATTERN, others: int | None = None
                               ) -> DataFrame:
    """Sale records of the matching batch documents: src_file, src_pos,
    modified_at and the seven text fields.  Every element child of a root is a record.

    The documents are checked first, unless the caller has done so and passes what
    ``require_well_formed`` found; they are then read as they are dealt out."""
    if others is None:
        docs = select_documents(txn_xml, pattern)
        others = require_well_formed(docs, "transaction batch")
    else:
        docs = txn_xml.where(matches_glob("file_name", pattern))
    recs = every_child(docs, "txn", TXN_CHILDREN, others=others)
    return recs.withColumnsRenamed({"file_name": "src_file", "pos": "src_pos"})


def scan_roster(rep_xml: DataFrame, pattern: str | None = None, validate: bool = True, only_reps: bool = False
                ) -> DataFrame:
    """Rep records: file_name, pos, rID (as written) and the first text of
    firstName, lastName and territory.  Every element child of a root is a record, or,
    with ``only_reps``, every ``<rep>``."""
    docs = deal_documents(rep_xml) if pattern is None else select_documents(rep_xml, pattern)
    others = require_well_formed(docs, "rep roster", "rep") if validate else 0
    return every_child(docs, "rep", [(c, c) for c in ROSTER_CHILDREN], ["rID"],
                       0 if only_reps else others).drop("modified_at")


def _each_document(docs: DataFrame, find: Callable[[ET.Element], list[tuple]], columns: list[str]) -> DataFrame:
    """The rows of text that ``find`` gives for the root of each document, with the document's
    file_name and their place in its rows (``ord``, from 1).

    A worker holds the elements and rows of one document at a time, however many it is sent.
    """
    names = ["file_name", "ord", *columns]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                found = find(ET.fromstring(content.as_py()))
                places = pa.array(range(1, len(found) + 1), pa.int64())
                values = [pa.array([row[i] for row in found], pa.string()) for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(found), pa.string()), places, *values],
                                                 names=names)

    schema = T.StructType([T.StructField(c, T.LongType() if c == "ord" else T.StringType()) for c in names])
    return docs.select("file_name", "content").mapInArrow(rows, schema)


def descendant_values(docs: DataFrame, tag: str) -> DataFrame:
    """Every element named ``tag`` at any depth: file_name, ord (1-based in
    document order) and its text (empty text for an empty element)."""
    if not tag.replace("_", "").replace("-", "").isalnum():
        raise ValueError(f"not an element name: {tag!r}")
    return _each_document(docs, lambda root: [("".join(e.itertext()),) for e in root.iter(tag)], ["value"])


def record_counts(docs: DataFrame) -> DataFrame:
    """Element children of the root per well-formed document."""
    ok = docs.where(well_formed("content"))
    return ok.select("file_name",
                     F.xpath_long("content", F.lit("count(/*/*)")).alias("records"))


def _sibling_pairs(root: ET.Element, tag: str, sibling: str) -> list[tuple[str, str | None]]:
    out = []
    for parent in root.iter():
        kids = list(parent)
        for i, el in enumerate(kids):
            if el.tag != tag:
                continue
            found = next((k for k in kids[i + 1:] if k.tag == sibling), None)
            out.append((el.text or "", None if found is None else (found.text or "")))
    return out


def sibling_lookup(docs: DataFrame, tag: str = "cust", sibling: str = "country") -> DataFrame:
    """Each ``tag`` element (document order) with the text of the first
    following sibling named ``sibling``, or null when none follows."""
    return _each_document(docs, lambda root: _sibling_pairs(root, tag, sibling), [tag, sibling])
