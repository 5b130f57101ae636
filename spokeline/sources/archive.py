"""Read finished XML activity summaries, of either layout, back into tables.

The lines of each file go to one task in their order and through a streaming
parser, so a file may be larger than memory. Files are told apart by content:
a record's own elements show its layout (see :mod:`spokeline.plans.xml_report`).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.operators.stored import store

SECTIONS = ["customer", "new_product", "store"]
RECORD_SCHEMA = (
    "file_name string, layout string, start_date date, end_date date, section string, fields map<string,string>, problem string"
)
_ARROW = pa.schema(
    [("file_name", pa.string()), ("layout", pa.string()), ("start_date", pa.date32()), ("end_date", pa.date32())]
    + [("section", pa.string()), ("fields", pa.map_(pa.string(), pa.string())), ("problem", pa.string())]
)
_BATCH = 5000  # records


class SummaryParser:
    """Collects the records of one file as its text is fed in pieces."""

    def __init__(self) -> None:
        self.records: list[tuple[str, str, dict]] = []
        self.span: dict[str, str] = {}
        self._path: list[str] = []
        self._text: list[str] | None = None
        self._fields: dict[str, str] = {}
        self._siblings = 0
        self._parser = expat.ParserCreate()
        self._parser.buffer_text = True
        self._parser.StartElementHandler = self._start
        self._parser.EndElementHandler = self._end
        self._parser.CharacterDataHandler = lambda text: self._text is not None and self._text.append(text)

    def feed(self, data: bytes, last: bool = False) -> None:
        """Raises ``ExpatError`` for text that is not well-formed, ``ValueError`` for another kind of document."""
        self._parser.Parse(data, last)

    def _start(self, name: str, _) -> None:
        if not self._path and name != "activity_summary":
            raise ValueError(f"the root element is {name}")
        self._path.append(name)
        self._text = []

    def _end(self, name: str) -> None:
        if self._text is not None:  # no element inside
            (self.span if "time_span" in self._path else self._fields)[name] = "".join(self._text)
            self._text = None
        self._path.pop()
        parent = self._path[-1] if self._path else None
        if parent == "customer_list" and name == "customer":
            self._add("corrected" if "brand" in self._fields else "original", name)
        elif name == "new_product":
            self._add("corrected" if parent == "product_list" else "original", name)
        elif parent == "store_list" and name == "store":
            self._add("corrected", name)
        elif parent == "store_list":
            # In the original layout a store is five elements in a row, without one around them.
            self._siblings += 1
            if self._siblings == 5:
                self._add("original", "store")
        elif name in ("customer_list", "product_list", "store_list"):
            if self._siblings:
                raise ValueError("the last store is incomplete")
            self._fields = {}

    def _add(self, layout: str, section: str) -> None:
        if not {"start_date", "end_date"} <= self.span.keys():
            raise ValueError("a record comes before the period")
        self.records.append((layout, section, self._fields))
        self._fields, self._siblings = {}, 0


def _file_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of files whose lines, ``(file_name, line)``, follow each other, then a row with a problem for a broken file."""
    name, parser, problem = None, None, None

    def taken() -> pa.RecordBatch:
        rows = [
            {
                "file_name": name,
                "layout": layout,
                "start_date": _dt.date.fromisoformat(parser.span["start_date"]),
                "end_date": _dt.date.fromisoformat(parser.span["end_date"]),
                "section": section,
                "fields": list(fields.items()),
            }
            for layout, section, fields in parser.records
        ]
        parser.records = []
        return pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    def feed(data: bytes, last: bool = False) -> None:
        nonlocal problem
        if problem is None:
            try:
                parser.feed(data, last)
                if last and not {"start_date", "end_date"} <= parser.span.keys():
                    raise ValueError("the period is missing")
            except (expat.ExpatError, ValueError) as error:
                problem, parser.records = str(error), []

    def ended() -> Iterator[pa.RecordBatch]:
        feed(b"", last=True)
        yield taken()
        if problem is not None:
            yield pa.RecordBatch.from_pylist([{"file_name": name, "problem": problem}], schema=_ARROW)

    for batch in batches:
        for file_name, line in zip(batch["file_name"].to_pylist(), batch["line"].to_pylist()):
            if file_name != name:
                if name is not None:
                    yield from ended()
                name, parser, problem = file_name, SummaryParser(), None
            feed(line + b"\n")
            if len(parser.records) >= _BATCH:
                yield taken()
    if name is not None:
        yield from ended()


def read_summary_files(spark: SparkSession, archive: str) -> DataFrame:
    """Every record of the XML files in a folder, and a row with a ``problem`` and no record for each broken file.

    A broken file may have records too, those before the fault.
    """
    lines = spark.read.option("pathGlobFilter", "*.xml").text(archive)
    ordered = (
        lines.select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").cast("binary").alias("line"),
        )
        .repartition("file_name")
        .sortWithinPartitions("file_name", "block", "place")
    )
    return ordered.select("file_name", "line").mapInArrow(_file_records, RECORD_SCHEMA)


def summary_archive_tables(spark: SparkSession, archive: str, folder: str) -> DataFrame:
    """Write the records of an archive's files as the tables ``customer``, ``new_product`` and ``store`` in ``folder``.

    A file that is not well-formed, or no summary, gives no record; the table ``rejected`` lists it with its
    problem. An empty file has no line and is skipped. A rerun replaces the tables. Returns all records.
    """
    rows = store(read_summary_files(spark, archive), "summary-archive").rows
    rejected = rows.where(F.col("problem").isNotNull()).select("file_name", "problem")
    rejected.write.mode("overwrite").parquet(f"{folder}/rejected")
    records = rows.where(F.col("problem").isNull()).join(rejected, "file_name", "left_anti").drop("problem")
    for section in SECTIONS:
        records.where(F.col("section") == section).write.mode("overwrite").parquet(f"{folder}/{section}")
    return spark.read.schema(records.schema).parquet(*[f"{folder}/{s}" for s in SECTIONS])
